SELECT replace(table_name, 'raw_', 'silver_') AS table_name, count(row_order) AS rows_read,
    count(*) FILTER (reason = 'null_id') AS null_id,
    count(*) FILTER (reason = 'superseded') AS superseded,
    count(*) FILTER (reason = 'no_customer') AS no_customer,
    count(*) FILTER (reason = 'bad_mrr') AS bad_mrr,
    rows_written, active_rows
FROM (
    SELECT 'raw_customers' AS table_name, count(*) AS rows_written, NULL AS active_rows FROM silver_customers
    UNION ALL SELECT 'raw_subscriptions', count(*), count(*) FILTER (is_active) FROM silver_subscriptions
    UNION ALL SELECT 'raw_feedbacks', count(*), NULL FROM silver_feedbacks
) LEFT JOIN row_fates USING (table_name)
GROUP BY ALL
