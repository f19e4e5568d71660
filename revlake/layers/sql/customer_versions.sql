-- Every exported row and later change of a customer, with its values cleaned. Exported rows have no change_no.
SELECT * REPLACE (
    coalesce(lower(regexp_replace(plan, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS plan,
    coalesce(lower(regexp_replace(segment, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS segment,
    coalesce(lower(regexp_replace(status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS status,
    coalesce(upper(regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'UNKNOWN') AS country,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d') THEN try_cast(created_at AS DATE) END AS created_at
)
FROM (SELECT * FROM raw_customers UNION ALL BY NAME SELECT * FROM customer_updates)
