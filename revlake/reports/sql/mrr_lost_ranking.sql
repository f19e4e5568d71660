SELECT dimension, dimension_value, avg_mrr_lost,
    rank() OVER (PARTITION BY dimension ORDER BY avg_mrr_lost DESC NULLS LAST) AS position
FROM gold_churn_analysis
