SELECT file_id, source_name,
    CASE WHEN expected IS NULL THEN 'unknown_source'
        WHEN content IS NULL THEN 'missing'
        WHEN len(lacking) > 0 THEN 'missing_columns'
        WHEN regexp_full_match(content, '\x{FEFF}?[\r\n]*(?:"[^"]*"|[^"\r\n])+(\r\n|\n)?') THEN 'empty'
        ELSE 'ok' END AS status,
    if(status = 'missing_columns', array_to_string(list_sort(lacking), ','), NULL) AS missing_columns
FROM (SELECT *, list_filter(expected, lambda name: NOT list_contains(header, name)) AS lacking FROM delivered_files)
