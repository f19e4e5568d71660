SELECT customer_id,
    (SELECT count(*) FROM silver_subscriptions s WHERE s.customer_id = o.customer_id) AS subscription_count,
    (SELECT count(*) FROM silver_feedbacks f WHERE f.customer_id = o.customer_id) AS feedback_count,
    (SELECT coalesce(sum(mrr), 0) FROM silver_subscriptions s WHERE s.customer_id = o.customer_id AND is_active)
        AS active_mrr,
    replace(customer_id, '_', '-') IN (SELECT customer_id FROM silver_customers) AS repairable
FROM (
    (SELECT customer_id FROM silver_subscriptions UNION SELECT customer_id FROM silver_feedbacks)
    EXCEPT SELECT customer_id FROM silver_customers
) o
