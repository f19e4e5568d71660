SELECT subscription_id, customer_id, plan, mrr, renewal_date, health_score
FROM (SELECT *, (start_date + to_years(unnest(range(1, 200))))::DATE AS renewal_date FROM service_periods)
LEFT JOIN customer_health_score USING (customer_id)
WHERE is_active AND billing_cycle = 'annual' AND renewal_date - DATE '2024-01-20' BETWEEN 1 AND 90
    AND renewal_date < stop_date
