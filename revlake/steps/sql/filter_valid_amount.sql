SELECT r.* FROM raw_subscriptions r JOIN subscription_versions v USING (row_order) WHERE v.mrr >= 0
