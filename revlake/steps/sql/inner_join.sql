SELECT feedback_id, customer_id, type, status FROM silver_feedbacks JOIN silver_customers USING (customer_id)
