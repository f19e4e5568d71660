SELECT * FROM silver_customers WHERE status = 'churned'
