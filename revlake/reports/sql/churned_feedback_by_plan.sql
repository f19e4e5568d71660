SELECT type, plan, status, count(*) AS total, rank() OVER (ORDER BY plan, count(*) DESC) AS position
FROM silver_feedbacks JOIN silver_customers USING (customer_id)
WHERE status = 'churned'
GROUP BY type, plan, status
