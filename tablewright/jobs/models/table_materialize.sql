SELECT b.account_id, c.family, a.plan_code, count(*) AS n_rows, count(DISTINCT b.id) AS n_ids,
       sum(b.amount) AS total_amount, max(b.updated_at) AS last_updated_at
FROM model_batches b
LEFT JOIN color_codes c ON c.color = b.color
LEFT JOIN accounts a ON a.account_id = b.account_id
GROUP BY ALL
