SELECT dimension, dimension_value,
    round_even(sum(amount)::DOUBLE * 100, 0) / 100 AS total_mrr,
    round_even(sum(if(is_active, amount, 0))::DOUBLE * 100, 0) / 100 AS active_mrr,
    count(*) AS subscription_count,
    count(*) FILTER (is_active) AS active_subscription_count,
    round_even(sum(amount)::DOUBLE / count(*) * 100, 0) / 100 AS avg_mrr
FROM subscriptions_by_dimension
GROUP BY ALL
