WITH RECURSIVE states AS (
    SELECT customer_id, month_end,
        coalesce(first(plan ORDER BY mrr DESC, plan) FILTER (stop_date > month_end), 'LAPSED') AS state
    FROM month_ends JOIN service_periods ON start_date <= month_end
    WHERE month_end >= DATE '2022-12-31'
    GROUP BY ALL
), observed AS (
    SELECT a.state, b.state AS next_state, count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM states a JOIN states b ON a.customer_id = b.customer_id AND b.month_end = last_day(a.month_end + 1)
    GROUP BY a.state, b.state
), chances AS (
    SELECT * FROM observed
    UNION ALL SELECT DISTINCT state, state, if(state IN (SELECT state FROM observed), 0, 1) FROM states
), outlook(months_ahead, state, expected_customers) AS (
    SELECT 0, state, (count(*) FILTER (month_end = DATE '2023-12-31'))::DOUBLE FROM states GROUP BY state
    UNION ALL
    SELECT months_ahead + 1, next_state, sum(expected_customers * chance)
    FROM outlook JOIN chances USING (state) WHERE months_ahead < 12 GROUP BY ALL
)
SELECT * FROM outlook
