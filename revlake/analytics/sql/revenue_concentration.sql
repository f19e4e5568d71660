SELECT customer_id, amount::DOUBLE AS active_mrr, rank() OVER (ORDER BY amount DESC) AS position,
    (sum(amount) OVER (ORDER BY amount DESC))::DOUBLE / (sum(amount) OVER ())::DOUBLE * 100 AS cumulative_pct
FROM (SELECT customer_id, sum(mrr::DECIMAL(18, 6)) AS amount FROM silver_subscriptions WHERE is_active GROUP BY ALL)
WHERE amount > 0
