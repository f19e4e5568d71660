-- The three suites in one table.
WITH amounts AS (SELECT mrr FROM subscription_versions WHERE change_no IS NULL),
findings(table_name, check_name, column_name, severity, observed) AS (
    SELECT DISTINCT table_name, 'row_count', '*', 'info', row_count::DOUBLE FROM column_profile
    UNION ALL
    SELECT table_name, if(is_optional, 'null_count', 'not_null'), column_name, if(is_optional, 'info', 'error'),
        null_count
    FROM (
        SELECT *, column_name IN ('country', 'end_date', 'nps_score', 'resolved')
            OR (table_name, column_name) = ('raw_feedbacks', 'customer_id') AS is_optional
        FROM column_profile
    )
    UNION ALL
    SELECT table_name, 'domain', column_name, 'warn', coalesce(sum(row_count), 0)
    FROM (VALUES
        ('raw_customers', 'plan'), ('raw_customers', 'segment'), ('raw_subscriptions', 'billing_cycle'),
        ('raw_feedbacks', 'type'), ('raw_feedbacks', 'channel'), ('raw_feedbacks', 'sentiment')
    ) checked(table_name, column_name) LEFT JOIN check_domain USING (table_name, column_name)
    GROUP BY ALL
    UNION ALL SELECT 'raw_subscriptions', 'non_negative', 'mrr', 'error', count(*) FROM amounts WHERE mrr < 0
    UNION ALL SELECT 'raw_subscriptions', 'min', 'mrr', 'info', min(mrr) FROM amounts
    UNION ALL SELECT 'raw_subscriptions', 'max', 'mrr', 'info', max(mrr) FROM amounts
    UNION ALL SELECT 'raw_subscriptions', 'mean', 'mrr', 'info', avg(mrr) FROM amounts
    UNION ALL SELECT 'raw_subscriptions', 'prefix_upper', 'subscription_id', 'warn', count(*)
        FROM raw_subscriptions WHERE starts_with(subscription_id, 'SUB-')
    UNION ALL SELECT 'raw_subscriptions', 'prefix_lower', 'subscription_id', 'warn', count(*)
        FROM raw_subscriptions WHERE starts_with(subscription_id, 'sub_')
    UNION ALL SELECT 'raw_feedbacks', 'range', 'nps_score', 'warn', count(*)
        FROM feedback_versions WHERE nps_score < 0 OR nps_score > 10
    UNION ALL SELECT 'raw_feedbacks', 'filled_on_nps', 'nps_score', 'info', count(nps_score)
        FROM raw_feedbacks WHERE channel = 'nps'
    UNION ALL SELECT 'raw_feedbacks', 'filled_elsewhere', 'nps_score', 'info', count(nps_score)
        FROM raw_feedbacks WHERE channel IS DISTINCT FROM 'nps'
)
SELECT replace(table_name, 'raw_', 'bronze_') AS table_name, check_name, column_name, severity, observed,
    severity = 'info' OR starts_with(check_name, 'prefix') OR observed = 0 AS passed
FROM findings
