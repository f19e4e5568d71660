SELECT plan, count(*) AS customers, rank() OVER (ORDER BY count(*) DESC) AS position
FROM silver_customers
GROUP BY plan
