SELECT file_id, record_no, column_name, source_name, cell_value
FROM delivered_cells
WHERE is_loadable AND NOT list_contains(expected, column_name) AND cell_value IS NOT NULL
