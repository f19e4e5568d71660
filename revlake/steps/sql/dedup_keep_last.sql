SELECT * FROM raw_customers WHERE row_order IN (SELECT max(row_order) FROM raw_customers GROUP BY customer_id)
