SELECT subscription_id, customer_id, subscription_status, customer_status FROM gold_customer_subscription
