SELECT last_day(first_day) AS month_end
FROM generate_series(DATE '2020-12-01', DATE '2023-12-01', INTERVAL 1 MONTH) months(first_day)
