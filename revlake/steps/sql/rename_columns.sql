SELECT * RENAME (status AS customer_status) FROM select_columns
