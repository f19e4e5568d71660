SELECT row_order, status, end_date,
    status = 'active' AND (end_date IS NULL OR end_date > DATE '2024-01-20') AS is_active
FROM subscription_versions
WHERE change_no IS NULL
