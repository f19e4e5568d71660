SELECT feedback_id, replace(f.customer_id, '_', '-') AS customer_id, contains(f.customer_id, '_') AS was_repaired,
    c.customer_id IS NOT NULL AS has_customer, plan, segment
FROM silver_feedbacks f LEFT JOIN silver_customers c ON replace(f.customer_id, '_', '-') = c.customer_id
