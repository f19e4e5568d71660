SELECT plan, billing_cycle, count(*) AS subscriptions, count(*) FILTER (stop_date <= DATE '2024-01-20') AS ended,
    sum(mrr * months) AS earned_revenue, sum(months) / nullif(ended, 0) AS expected_months,
    earned_revenue / nullif(ended, 0) AS lifetime_value
FROM (SELECT *, (least(stop_date, DATE '2024-01-20') - start_date) / 30.4375 AS months FROM service_periods)
WHERE start_date <= DATE '2024-01-20'
GROUP BY plan, billing_cycle
