SELECT *
FROM (
    SELECT file_id, record_no, column_name, cell_value
    FROM delivered_cells WHERE source_name = 'feedbacks' AND is_loadable
) PIVOT (any_value(cell_value) FOR column_name IN (
    'feedback_id', 'customer_id', 'type', 'channel', 'sentiment', 'message', 'created_at', 'nps_score', 'resolved'
))
