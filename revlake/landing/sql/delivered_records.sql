-- Every record of every delivered file as a list of unquoted fields. The header is record 0.
SELECT file_id, place - 1 AS record_no,
    list_transform(
        regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
FROM (
    SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (
        SELECT file_id,
            regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\r\n])+') AS records
        FROM landing_files
    )
)
