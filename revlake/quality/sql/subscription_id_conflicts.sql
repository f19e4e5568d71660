SELECT v.subscription_id, count(*) AS versions, count(DISTINCT r.subscription_id) AS spellings,
    count(DISTINCT r.customer_id) AS customers, max(row_order) AS kept_row_order,
    arg_max(r.customer_id, row_order) AS kept_customer_id
FROM raw_subscriptions r JOIN subscription_versions v USING (row_order)
WHERE r.subscription_id IS NOT NULL AND r.customer_id IS NOT NULL
GROUP BY v.subscription_id
HAVING spellings > 1 OR customers > 1
