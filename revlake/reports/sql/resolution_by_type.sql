SELECT dimension_value, resolution_rate_pct, rank() OVER (ORDER BY resolution_rate_pct) AS position
FROM gold_feedback_metrics
WHERE dimension = 'type'
