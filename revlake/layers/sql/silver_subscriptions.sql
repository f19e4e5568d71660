SELECT subscription_id, customer_id, plan, status, mrr, start_date, end_date, billing_cycle,
    status = 'active' AND (end_date IS NULL OR end_date > DATE '2024-01-20') AS is_active,
    DATE '2024-01-20' - start_date AS subscription_age_days
FROM subscription_versions
WHERE change_no IS NULL AND customer_id IS NOT NULL
QUALIFY row_order = max(row_order) OVER (PARTITION BY subscription_id) AND mrr >= 0
