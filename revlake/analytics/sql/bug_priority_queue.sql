SELECT segment, row_number() OVER (PARTITION BY segment ORDER BY amount DESC, open_bugs DESC, customer_id) AS position,
    customer_id, amount::DOUBLE AS active_mrr, open_bugs, oldest_bug_date
FROM silver_customers
JOIN (
    SELECT customer_id, sum(mrr::DECIMAL(18, 6)) AS amount FROM silver_subscriptions WHERE is_active GROUP BY ALL
) USING (customer_id)
JOIN (
    SELECT customer_id, count(*) AS open_bugs, min(created_at) AS oldest_bug_date
    FROM silver_feedbacks WHERE type = 'bug' AND NOT resolved GROUP BY ALL
) USING (customer_id)
WHERE amount > 0
QUALIFY position <= 20
