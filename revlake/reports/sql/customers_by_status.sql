SELECT status, count(*) AS customers, count(*) / sum(count(*)) OVER () * 100 AS pct,
    rank() OVER (ORDER BY count(*) DESC) AS position
FROM silver_customers
GROUP BY status
