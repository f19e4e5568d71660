SELECT *, TIMESTAMP '2024-01-20 06:00:00' AS _ingested_at, 'customers.csv' AS _source_file,
    'daily_2024-01-20' AS _dag_run_id
FROM raw_customers
