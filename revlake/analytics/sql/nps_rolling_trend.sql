SELECT plan, day::DATE AS calendar_day, count(*) AS scores, avg(nps_score) AS avg_nps_score,
    (count(*) FILTER (nps_score >= 9) - count(*) FILTER (nps_score <= 6)) / count(*) * 100 AS nps
FROM silver_feedbacks f
JOIN silver_customers USING (customer_id)
JOIN generate_series(DATE '2021-01-01', DATE '2024-01-20', INTERVAL 1 DAY) days(day)
    ON f.created_at BETWEEN day::DATE - 89 AND day::DATE
WHERE nps_score IS NOT NULL
GROUP BY ALL
