SELECT d.*, count(c.column_name) AS row_count, row_count - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[\t-\r\x85\pZ]*')) AS blank_count,
    count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length
FROM (SELECT 'raw_' || source_name AS table_name, unnest(expected) AS column_name FROM declared_columns) d
LEFT JOIN raw_cells c USING (table_name, column_name)
GROUP BY d.table_name, d.column_name
