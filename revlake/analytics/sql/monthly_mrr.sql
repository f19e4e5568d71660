SELECT month_end, plan, sum(mrr) AS mrr, count(*) AS subscriptions, count(DISTINCT customer_id) AS customers
FROM month_ends JOIN service_periods ON start_date <= month_end AND stop_date > month_end
WHERE month_end >= DATE '2021-01-01'
GROUP BY ALL
