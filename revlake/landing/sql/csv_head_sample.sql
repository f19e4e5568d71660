SELECT file_id, record_no, cell_value AS subscription_id
FROM delivered_cells
WHERE source_name = 'subscriptions' AND column_name = 'subscription_id' AND record_no <= 5
