SELECT * FROM raw_subscriptions UNION ALL BY NAME SELECT * FROM subscription_updates
