SELECT plan, sum(if(is_active, mrr, 0)) AS active_mrr, count(*) FILTER (is_active) AS active_subscription_count,
    (sum(mrr::DECIMAL(18, 6)) FILTER (status = 'cancelled'))::DOUBLE / count(*) FILTER (status = 'cancelled')
        AS avg_mrr_lost
FROM silver_subscriptions
GROUP BY plan
