WITH states AS (
    SELECT customer_id, NULL::BIGINT AS change_no, plan, segment, status FROM silver_customers
    UNION
    SELECT customer_id, change_no, plan, segment, status
    FROM customer_versions WHERE change_no IS NOT NULL AND customer_id IS NOT NULL
), openers AS (
    SELECT * FROM states
    QUALIFY [plan, segment, status] IS DISTINCT FROM
        lag([plan, segment, status]) OVER (PARTITION BY customer_id ORDER BY change_no NULLS FIRST)
)
SELECT customer_id, row_number() OVER in_order AS version_no, plan, segment, status, change_no AS from_change_no,
    lead(change_no) OVER in_order AS to_change_no, to_change_no IS NULL AS is_current
FROM openers
WINDOW in_order AS (PARTITION BY customer_id ORDER BY change_no NULLS FIRST)
