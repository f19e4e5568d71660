SELECT 'customers_by_status' AS report_name, count(*) AS row_count FROM customers_by_status
UNION ALL SELECT 'customers_by_plan', count(*) FROM customers_by_plan
UNION ALL SELECT 'customers_by_segment', count(*) FROM customers_by_segment
UNION ALL SELECT 'mrr_ranking', count(*) FROM mrr_ranking
UNION ALL SELECT 'churn_rate_ranking', count(*) FROM churn_rate_ranking
UNION ALL SELECT 'mrr_lost_ranking', count(*) FROM mrr_lost_ranking
UNION ALL SELECT 'feedback_by_type_and_status', count(*) FROM feedback_by_type_and_status
UNION ALL SELECT 'feedback_status_pivot', count(*) FROM feedback_status_pivot
UNION ALL SELECT 'feedback_status_share', count(*) FROM feedback_status_share
UNION ALL SELECT 'churned_feedback_by_plan', count(*) FROM churned_feedback_by_plan
UNION ALL SELECT 'churned_feedback_pivot', count(*) FROM churned_feedback_pivot
UNION ALL SELECT 'sentiment_by_channel', count(*) FROM sentiment_by_channel
UNION ALL SELECT 'resolution_by_type', count(*) FROM resolution_by_type
UNION ALL SELECT 'nps_by_channel', count(*) FROM nps_by_channel
