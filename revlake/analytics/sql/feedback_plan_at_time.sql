SELECT feedback_id, f.customer_id, subscription_id, plan, mrr,
    CASE WHEN start_date IS NOT NULL THEN coalesce(end_date <= created_at, false) END AS had_ended
FROM silver_feedbacks f LEFT JOIN silver_subscriptions s ON s.customer_id = f.customer_id AND start_date <= created_at
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY start_date DESC, subscription_id DESC NULLS LAST) = 1
