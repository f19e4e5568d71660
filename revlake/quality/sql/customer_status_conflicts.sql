SELECT c.customer_id, c.status, c.plan,
    CASE WHEN c.status = 'active' AND count(mrr) = 0 THEN 'active_without_subscription'
        WHEN c.status IN ('churned', 'trial') AND count(mrr) > 0 THEN 'inactive_but_billed'
        WHEN count(mrr) > 0 AND count(*) FILTER (s.plan = c.plan) = 0 THEN 'plan_mismatch' END AS conflict,
    count(mrr) AS active_subscriptions, coalesce(sum(mrr), 0) AS active_mrr
FROM silver_customers c LEFT JOIN silver_subscriptions s ON s.customer_id = c.customer_id AND is_active
GROUP BY c.customer_id, c.status, c.plan
HAVING conflict IS NOT NULL
