SELECT row_order, r.start_date, r.end_date, v.start_date AS clean_start_date, v.end_date AS clean_end_date
FROM raw_subscriptions r JOIN subscription_versions v USING (row_order)
