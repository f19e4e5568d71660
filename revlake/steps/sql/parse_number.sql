SELECT row_order, r.mrr, v.mrr AS clean_mrr FROM raw_subscriptions r JOIN subscription_versions v USING (row_order)
