SELECT dimension_value, avg_nps_score
FROM gold_feedback_metrics
WHERE dimension = 'channel' AND avg_nps_score IS NOT NULL
