-- Every exported row with the reason for its removal, which is null if it reaches silver.
SELECT 'raw_customers' AS table_name, row_order, max(row_order) OVER (PARTITION BY customer_id) AS winner,
    CASE WHEN customer_id IS NULL THEN 'null_id' WHEN row_order < winner THEN 'superseded' END AS reason
FROM raw_customers
UNION ALL
SELECT 'raw_subscriptions', row_order,
    max(row_order) FILTER (customer_id IS NOT NULL) OVER (PARTITION BY subscription_id) AS winner,
    CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN row_order < winner THEN 'superseded'
        WHEN mrr IS NULL OR mrr < 0 THEN 'bad_mrr' END
FROM subscription_versions WHERE change_no IS NULL
UNION ALL
SELECT 'raw_feedbacks', row_order, max(row_order) OVER (PARTITION BY feedback_id) AS winner,
    CASE WHEN feedback_id IS NULL THEN 'null_id' WHEN row_order < winner THEN 'superseded'
        WHEN customer_id IS NULL THEN 'no_customer' END
FROM raw_feedbacks
