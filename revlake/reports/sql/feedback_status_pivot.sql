SELECT type,
    count(*) FILTER (status = 'active') AS active,
    count(*) FILTER (status = 'churned') AS churned,
    count(*) FILTER (status = 'trial') AS trial,
    count(*) FILTER (status NOT IN ('active', 'churned', 'trial')) AS other_status
FROM silver_feedbacks JOIN silver_customers USING (customer_id)
GROUP BY type
