SELECT dimension, dimension_value,
    count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (customer_status = 'churned') AS churned_customers,
    round_even(churned_customers / total_customers * 100 * 100, 0) / 100 AS churn_rate_pct,
    count(*) FILTER (subscription_status = 'cancelled') AS cancelled_subscriptions,
    round_even((sum(amount) FILTER (subscription_status = 'cancelled'))::DOUBLE / cancelled_subscriptions * 100, 0)
        / 100 AS avg_mrr_lost
FROM subscriptions_by_dimension
WHERE dimension IN ('plan', 'segment')
GROUP BY dimension, dimension_value
