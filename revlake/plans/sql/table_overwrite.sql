SELECT * FROM subscription_updates
