WITH lives AS (
    SELECT plan, stop_date <= DATE '2024-01-20' AS has_ended, least(stop_date, DATE '2024-01-20') - start_date AS days
    FROM service_periods WHERE start_date <= DATE '2024-01-20'
), endings AS (
    SELECT plan, days AS duration_days,
        (SELECT count(*) FROM lives o WHERE o.plan = l.plan AND o.days >= l.days) AS at_risk, count(*) AS ended
    FROM lives l WHERE has_ended GROUP BY plan, days
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY duration_days) AS survival FROM endings
