SELECT plan,
    count(*) FILTER (billing_cycle = 'monthly') AS monthly,
    count(*) FILTER (billing_cycle = 'annual') AS annual,
    count(*) FILTER (billing_cycle NOT IN ('monthly', 'annual')) AS other_billing_cycle
FROM silver_subscriptions
GROUP BY plan
