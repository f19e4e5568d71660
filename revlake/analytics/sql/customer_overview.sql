SELECT customer_id, plan, segment, status, billing.*, voice.*
FROM silver_customers c,
    LATERAL (
        SELECT count(*) AS subscription_count, coalesce(sum(mrr) FILTER (is_active), 0) AS active_mrr,
            min(start_date) AS first_start_date
        FROM silver_subscriptions s WHERE s.customer_id = c.customer_id
    ) billing,
    LATERAL (
        SELECT count(*) AS feedback_count,
            count(*) FILTER (type IN ('bug', 'complaint') AND NOT resolved) AS open_problems,
            avg(nps_score) AS avg_nps_score, max(f.created_at) AS last_feedback_date
        FROM silver_feedbacks f WHERE f.customer_id = c.customer_id
    ) voice
