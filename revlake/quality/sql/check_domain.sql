SELECT table_name, column_name, cell AS bad_value, count(*) AS row_count
FROM raw_cells JOIN (VALUES
    ('raw_customers', 'plan', ['starter', 'growth', 'enterprise']),
    ('raw_customers', 'segment', ['SMB', 'Mid-Market', 'Enterprise']),
    ('raw_customers', 'status', ['active', 'churned', 'trial']),
    ('raw_subscriptions', 'plan', ['starter', 'growth', 'enterprise']),
    ('raw_subscriptions', 'status', ['active', 'cancelled', 'trial']),
    ('raw_subscriptions', 'billing_cycle', ['monthly', 'annual']),
    ('raw_feedbacks', 'type', ['praise', 'bug', 'complaint', 'feature_request', 'support']),
    ('raw_feedbacks', 'channel', ['nps', 'suporte', 'formulario', 'email', 'plataforma']),
    ('raw_feedbacks', 'sentiment', ['positive', 'negative', 'neutral'])
) declared(table_name, column_name, allowed) USING (table_name, column_name)
WHERE cell IS NULL OR NOT list_contains(allowed, cell)
GROUP BY ALL
