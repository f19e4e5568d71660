-- Each silver row's dates, read from its last version in any of four formats.
SELECT table_name, record_id, moments[1]::DATE AS first_date, moments[2]::DATE AS end_date,
    if(table_name = 'silver_feedbacks', NULL, floor(date_diff('second', moments[1], TIMESTAMP '2024-01-20') / 86400))
        ::BIGINT AS age_days,
    CASE WHEN table_name = 'silver_subscriptions'
        THEN status = 'active' AND coalesce(moments[2] > TIMESTAMP '2024-01-20', true) END AS is_active
FROM (
    SELECT *, list_transform(texts, lambda text: CASE
        WHEN text LIKE '0000%' OR text LIKE '%/0000' THEN NULL
        WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_cast(text AS TIMESTAMP)
        WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') THEN try_strptime(text, '%d/%m/%Y')
        WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
    END) AS moments
    FROM (
        SELECT 'silver_customers' AS table_name, customer_id AS record_id, NULL AS status, [created_at] AS texts
        FROM raw_customers
        WHERE customer_id IS NOT NULL
        QUALIFY row_order = max(row_order) OVER (PARTITION BY customer_id)
        UNION ALL
        SELECT 'silver_subscriptions', cleaned.subscription_id, cleaned.status, [sent.start_date, sent.end_date]
        FROM subscription_versions cleaned JOIN raw_subscriptions sent USING (row_order)
        WHERE cleaned.customer_id IS NOT NULL
        QUALIFY row_order = max(row_order) OVER (PARTITION BY cleaned.subscription_id) AND cleaned.mrr >= 0
        UNION ALL
        SELECT 'silver_feedbacks', feedback_id, NULL, [created_at]
        FROM raw_feedbacks
        WHERE feedback_id IS NOT NULL
        QUALIFY row_order = max(row_order) OVER (PARTITION BY feedback_id) AND customer_id IS NOT NULL
    )
)
