SELECT subscription_id, customer_id, plan, status, mrr, start_date, end_date, billing_cycle,
    status = 'active' AND (end_date IS NULL OR end_date > DATE '2024-02-03') AS is_active,
    DATE '2024-02-03' - start_date AS subscription_age_days
FROM subscription_versions
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subscription_id ORDER BY change_no DESC NULLS LAST, row_order DESC) = 1
    AND mrr >= 0
