SELECT row_order, r.created_at, DATE '2024-01-20' - v.created_at AS customer_age_days
FROM raw_customers r JOIN customer_versions v USING (row_order)
