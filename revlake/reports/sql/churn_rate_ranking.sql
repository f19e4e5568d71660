SELECT dimension, dimension_value, churn_rate_pct,
    rank() OVER (PARTITION BY dimension ORDER BY churn_rate_pct DESC) AS position
FROM gold_churn_analysis
