WITH members AS (
    SELECT customer_id, min(month_end) AS cohort_month_end, arg_min(level, month_end) AS first_level
    FROM customer_levels WHERE level > 0 AND month_end >= DATE '2021-01-01' GROUP BY customer_id
)
SELECT cohort_month_end, date_diff('month', cohort_month_end, month_end)::INT AS months_since,
    count(*) AS cohort_customers, count(*) FILTER (level > 0) AS retained_customers, sum(level)::DOUBLE AS mrr,
    retained_customers / cohort_customers * 100 AS retention_pct,
    mrr / sum(first_level)::DOUBLE * 100 AS revenue_retention_pct
FROM members JOIN customer_levels USING (customer_id)
WHERE month_end >= cohort_month_end
GROUP BY cohort_month_end, month_end
