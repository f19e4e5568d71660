-- Every delivered file with its header and the columns that its source should have.
SELECT f.*, coalesce(fields, []) AS header, expected
FROM landing_files f
LEFT JOIN declared_columns USING (source_name)
LEFT JOIN delivered_records r ON f.file_id = r.file_id AND record_no = 0
