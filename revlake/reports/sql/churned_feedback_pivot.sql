SELECT type,
    count(*) FILTER (plan = 'enterprise') AS enterprise,
    count(*) FILTER (plan = 'growth') AS growth,
    count(*) FILTER (plan = 'starter') AS starter,
    count(*) FILTER (plan NOT IN ('enterprise', 'growth', 'starter')) AS other_plan
FROM silver_feedbacks JOIN silver_customers USING (customer_id)
WHERE status = 'churned'
GROUP BY type
