SELECT account_id, count(*) AS n_rows, sum(amount) AS open_amount, credit_limit
FROM model_batches JOIN accounts USING (account_id)
WHERE row_status = 'placed'
GROUP BY account_id, credit_limit
HAVING sum(amount) > credit_limit
