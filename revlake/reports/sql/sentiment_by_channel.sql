SELECT dimension_value, positive_pct, negative_pct FROM gold_feedback_metrics WHERE dimension = 'channel'
