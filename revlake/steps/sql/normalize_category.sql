SELECT row_order, r.plan, r.segment, r.status,
    v.plan AS clean_plan, v.segment AS clean_segment, v.status AS clean_status
FROM raw_customers r JOIN customer_versions v USING (row_order)
