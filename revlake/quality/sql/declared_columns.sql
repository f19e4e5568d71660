SELECT source_name, string_split(names, ' ') AS expected
FROM (VALUES
    ('customers', 'customer_id name email plan segment status created_at country'),
    ('subscriptions', 'subscription_id customer_id plan status mrr start_date end_date billing_cycle'),
    ('feedbacks', 'feedback_id customer_id type channel sentiment message created_at nps_score resolved')
) declared(source_name, names)
