WITH account_sales AS (
    SELECT account_id, sum(amount) AS amount FROM model_batches WHERE amount > 0 GROUP BY ALL
)
SELECT city, count(*) AS n_accounts, sum(amount) AS total_amount, max(amount) AS largest_amount
FROM account_sales JOIN accounts USING (account_id)
GROUP BY ALL
