SELECT customer_id, name, email, plan, segment, status, created_at, country,
    DATE '2024-01-20' - created_at AS customer_age_days
FROM customer_versions
WHERE change_no IS NULL AND customer_id IS NOT NULL
QUALIFY row_order = max(row_order) OVER (PARTITION BY customer_id)
