SELECT s.* RENAME (status AS subscription_status),
    c.name, c.email, c.segment, c.status AS customer_status, c.country, c.customer_age_days, c.created_at
FROM silver_subscriptions s LEFT JOIN silver_customers c ON s.customer_id = c.customer_id
