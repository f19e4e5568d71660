SELECT country, count(*) AS row_count, rank() OVER (ORDER BY count(*) DESC) AS position
FROM raw_customers
WHERE country IS NOT NULL
GROUP BY country
