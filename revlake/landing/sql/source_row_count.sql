SELECT file_id,
    len(regexp_split_to_array(regexp_replace(any_value(content), '(\r\n|\n|\r)$', ''), '\r\n|\n|\r')) - 1
        AS source_row_count,
    count(*) - 1 AS record_count,
    count(*) FILTER (len(fields) > len(header)) AS overlong_records,
    source_row_count = record_count AS counts_match
FROM delivered_files JOIN check_source USING (file_id) JOIN delivered_records USING (file_id)
WHERE status = 'ok'
GROUP BY file_id
