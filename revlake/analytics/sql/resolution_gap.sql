SELECT *, resolved_count / feedback_count * 100 AS resolution_pct,
    sum(resolved_count) OVER (PARTITION BY segment) / sum(feedback_count) OVER (PARTITION BY segment) * 100
        AS segment_pct,
    sum(resolved_count) OVER () / sum(feedback_count) OVER () * 100 AS overall_pct,
    resolved_count * sum(feedback_count) OVER () < feedback_count * sum(resolved_count) OVER () AS below_average
FROM (
    SELECT segment, type, count(*) AS feedback_count, count(*) FILTER (resolved) AS resolved_count
    FROM silver_feedbacks LEFT JOIN silver_customers USING (customer_id)
    GROUP BY ALL
)
