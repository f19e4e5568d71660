WITH moves AS (
    SELECT month_end, level, lag(level) OVER in_order AS before,
        max(level) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
    FROM customer_levels
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY month_end)
)
SELECT month_end,
    coalesce(sum(before), 0)::DOUBLE AS opening_mrr,
    sum(if(before = 0 AND peak = 0, level, 0))::DOUBLE AS new_mrr,
    sum(if(before = 0 AND peak > 0, level, 0))::DOUBLE AS reactivated_mrr,
    sum(if(before > 0 AND level > before, level - before, 0))::DOUBLE AS expansion_mrr,
    sum(if(level > 0 AND level < before, before - level, 0))::DOUBLE AS contraction_mrr,
    sum(if(level = 0, before, 0))::DOUBLE AS churned_mrr,
    coalesce(sum(level), 0)::DOUBLE AS closing_mrr,
    count(*) FILTER (before > 0) AS opening_customers,
    count(*) FILTER (before > 0 AND level = 0) AS lost_customers
FROM month_ends LEFT JOIN moves USING (month_end)
WHERE month_end >= DATE '2021-01-01'
GROUP BY month_end
