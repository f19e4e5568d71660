SELECT *, TIMESTAMP '2024-01-20 06:00:00' AS _processed_at FROM drop_columns
