SELECT row_order, r.country, v.country AS clean_country FROM raw_customers r JOIN customer_versions v USING (row_order)
