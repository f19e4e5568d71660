SELECT dimension, dimension_value, count(*) AS customers, count(*) FILTER (status = 'churned') AS churned
FROM silver_customers UNPIVOT (dimension_value FOR dimension IN (plan, segment, country))
GROUP BY ALL
