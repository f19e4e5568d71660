SELECT type, status, count(*) AS total, row_number() OVER (ORDER BY type, status) AS position
FROM silver_feedbacks JOIN silver_customers USING (customer_id)
GROUP BY type, status
