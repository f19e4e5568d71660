-- Every exported row and later change of a subscription, with its values cleaned. Exported rows have no change_no.
SELECT * REPLACE (
    regexp_replace(
        replace(upper(regexp_replace(subscription_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'SUB_', 'SUB-'),
        '^SUB([0-9])', 'SUB-\1'
    ) AS subscription_id,
    coalesce(lower(regexp_replace(plan, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS plan,
    coalesce(lower(regexp_replace(status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS status,
    coalesce(lower(regexp_replace(billing_cycle, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none')
        AS billing_cycle,
    CASE WHEN regexp_full_match(mrr, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(mrr AS DOUBLE)) THEN try_cast(mrr AS DOUBLE) END AS mrr,
    CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\d') THEN try_cast(start_date AS DATE) END AS start_date,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d\d-\d\d') THEN try_cast(end_date AS DATE) END AS end_date
)
FROM (SELECT * FROM raw_subscriptions UNION ALL BY NAME SELECT * FROM subscription_updates)
