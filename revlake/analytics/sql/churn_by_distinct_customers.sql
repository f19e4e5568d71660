SELECT dimension, dimension_value,
    count(DISTINCT customer_id) AS total_customers,
    count(DISTINCT customer_id) FILTER (customer_status = 'churned') AS churned_customers,
    round_even(churned_customers / total_customers * 100 * 100, 0) / 100 AS churn_rate_pct
FROM subscriptions_by_dimension
WHERE dimension IN ('plan', 'segment')
GROUP BY dimension, dimension_value
