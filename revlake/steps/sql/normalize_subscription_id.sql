SELECT row_order, r.subscription_id, v.subscription_id AS clean_subscription_id
FROM raw_subscriptions r JOIN subscription_versions v USING (row_order)
