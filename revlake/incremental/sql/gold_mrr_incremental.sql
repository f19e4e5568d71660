WITH days(day) AS (
    SELECT delivered_on FROM customer_updates UNION SELECT delivered_on FROM subscription_updates
), known_customers AS (
    SELECT day, customer_id, segment, country
    FROM days JOIN customer_versions ON delivered_on IS NULL OR delivered_on <= day
    QUALIFY row_number() OVER (PARTITION BY day, customer_id ORDER BY change_no DESC NULLS LAST, row_order DESC) = 1
), known_subscriptions AS (
    SELECT day, customer_id, plan, billing_cycle, mrr::DECIMAL(18, 6) AS amount,
        status = 'active' AND (end_date IS NULL OR end_date > day) AS is_active
    FROM days JOIN subscription_versions ON delivered_on IS NULL OR delivered_on <= day
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY day, subscription_id ORDER BY change_no DESC NULLS LAST, row_order DESC) = 1
        AND mrr >= 0
)
SELECT day AS delivered_on, dimension, dimension_value,
    round_even(sum(amount)::DOUBLE * 100, 0) / 100 AS total_mrr,
    round_even(sum(if(is_active, amount, 0))::DOUBLE * 100, 0) / 100 AS active_mrr,
    count(*) AS subscription_count,
    count(*) FILTER (is_active) AS active_subscription_count,
    round_even(sum(amount)::DOUBLE / count(*) * 100, 0) / 100 AS avg_mrr
FROM (
    SELECT day, amount, is_active, unnest(['plan', 'segment', 'billing_cycle', 'country']) AS dimension,
        unnest([plan, segment, billing_cycle, country]) AS dimension_value
    FROM known_subscriptions LEFT JOIN known_customers USING (day, customer_id)
)
GROUP BY ALL
