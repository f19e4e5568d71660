SELECT feedback_id, customer_id, type, plan, segment
FROM silver_feedbacks LEFT JOIN silver_customers USING (customer_id)
