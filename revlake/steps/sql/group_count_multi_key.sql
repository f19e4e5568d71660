SELECT plan, billing_cycle, count(*) AS total FROM silver_subscriptions GROUP BY plan, billing_cycle
