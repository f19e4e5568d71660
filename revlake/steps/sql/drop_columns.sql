SELECT * EXCLUDE _dag_run_id FROM ingest_lineage
