SELECT customer_id, name, email, segment, status, country, customer_age_days, created_at FROM silver_customers
