SELECT customer_id, plan, min(day) AS first_day, max(day) AS last_day, count(*) AS overlap_days,
    max(running) AS most_at_once
FROM (
    SELECT customer_id, plan, day::DATE AS day, count(*) AS running
    FROM (
        SELECT *, unnest(range(start_date, least(stop_date, DATE '2024-01-21'), INTERVAL 1 DAY)) AS day
        FROM service_periods WHERE mrr > 0
    )
    GROUP BY ALL
)
WHERE running > 1
GROUP BY customer_id, plan
