SELECT plan AS from_plan, to_plan, count(*) AS transitions, count(DISTINCT customer_id) AS customers,
    sum(mrr) AS mrr_before, sum(to_mrr) AS mrr_after
FROM (
    SELECT customer_id, plan, mrr, lead(plan) OVER in_order AS to_plan, lead(mrr) OVER in_order AS to_mrr
    FROM silver_subscriptions
    WHERE status IN ('active', 'cancelled') AND start_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY start_date, subscription_id NULLS LAST)
)
WHERE to_plan IS NOT NULL
GROUP BY ALL
