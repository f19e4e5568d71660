SELECT feedback_id, customer_id, type, channel, sentiment, message, created_at,
    CASE WHEN channel = 'nps' AND (nps_score < 0 OR nps_score > 10) THEN NULL ELSE nps_score END AS nps_score,
    resolved
FROM feedback_versions
WHERE feedback_id IS NOT NULL
QUALIFY row_order = max(row_order) OVER (PARTITION BY feedback_id) AND customer_id IS NOT NULL
