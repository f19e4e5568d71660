SELECT plan, count(DISTINCT customer_id) AS total_customers FROM silver_subscriptions GROUP BY plan
