SELECT table_name,
    count(*) FILTER (parsed > DATE '2024-01-20') AS future_rows,
    count(*) FILTER (text IS NOT NULL AND parsed IS NULL) AS unreadable_rows,
    max(parsed) AS latest_date, future_rows = 0 AS passed
FROM (VALUES ('raw_customers'), ('raw_feedbacks')) names(table_name) LEFT JOIN (
    SELECT 'raw_customers' AS table_name, r.created_at AS text, v.created_at AS parsed
    FROM raw_customers r JOIN customer_versions v USING (row_order)
    UNION ALL
    SELECT 'raw_feedbacks', r.created_at, v.created_at FROM raw_feedbacks r JOIN feedback_versions v USING (row_order)
) USING (table_name)
GROUP BY table_name
