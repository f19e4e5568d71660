-- Every field under a header name in the files that are ok. A file is loadable if none of its records is too long.
SELECT file_id, record_no, source_name, file_name, expected, overlong_records = 0 AS is_loadable,
    unnest(header) AS column_name,
    unnest(list_transform(
        fields[:len(header)],
        lambda field: if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
    )) AS cell_value
FROM delivered_files JOIN source_row_count USING (file_id) JOIN delivered_records USING (file_id)
WHERE record_no > 0
