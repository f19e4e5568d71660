-- The silver customers and subscriptions of the exports against those with all later changes.
SELECT table_name, record_id, change, if(change = 'updated', differing, NULL) AS changed_columns, active_mrr_change
FROM (
    SELECT 'silver_customers' AS table_name, customer_id AS record_id,
        CASE WHEN a.plan IS NULL THEN 'inserted' WHEN b.plan IS NULL THEN 'deleted' ELSE 'updated' END AS change,
        concat_ws(
            ',',
            if(a.country IS DISTINCT FROM b.country, 'country', NULL),
            if(a.created_at IS DISTINCT FROM b.created_at, 'created_at', NULL),
            if(a.email IS DISTINCT FROM b.email, 'email', NULL),
            if(a.name IS DISTINCT FROM b.name, 'name', NULL),
            if(a.plan IS DISTINCT FROM b.plan, 'plan', NULL),
            if(a.segment IS DISTINCT FROM b.segment, 'segment', NULL),
            if(a.status IS DISTINCT FROM b.status, 'status', NULL)
        ) AS differing,
        NULL::DOUBLE AS active_mrr_change
    FROM silver_customers a FULL JOIN (
        SELECT * FROM customer_versions
        WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY change_no DESC NULLS LAST, row_order DESC) = 1
    ) b USING (customer_id)
    UNION ALL
    SELECT 'silver_subscriptions', coalesce(a.subscription_id, b.subscription_id),
        CASE WHEN a.plan IS NULL THEN 'inserted' WHEN b.plan IS NULL THEN 'deleted' ELSE 'updated' END,
        concat_ws(
            ',',
            if(a.billing_cycle IS DISTINCT FROM b.billing_cycle, 'billing_cycle', NULL),
            if(a.customer_id IS DISTINCT FROM b.customer_id, 'customer_id', NULL),
            if(a.end_date IS DISTINCT FROM b.end_date, 'end_date', NULL),
            if(a.is_active IS DISTINCT FROM b.is_active, 'is_active', NULL),
            if(a.mrr IS DISTINCT FROM b.mrr, 'mrr', NULL),
            if(a.plan IS DISTINCT FROM b.plan, 'plan', NULL),
            if(a.start_date IS DISTINCT FROM b.start_date, 'start_date', NULL),
            if(a.status IS DISTINCT FROM b.status, 'status', NULL)
        ),
        if(b.is_active, b.mrr, 0) - if(a.is_active, a.mrr, 0)
    FROM silver_subscriptions a
    FULL JOIN silver_subscriptions_upsert b ON a.subscription_id IS NOT DISTINCT FROM b.subscription_id
)
WHERE differing != ''
