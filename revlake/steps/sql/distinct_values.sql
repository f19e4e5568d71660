SELECT DISTINCT billing_cycle FROM raw_subscriptions
