WITH first_trials AS (
    SELECT * FROM silver_subscriptions
    WHERE status = 'trial' AND start_date < end_date AND end_date <= DATE '2024-01-20'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY start_date, subscription_id NULLS LAST) = 1
), outcomes AS (
    SELECT plan,
        EXISTS (
            SELECT * FROM silver_feedbacks f
            WHERE f.customer_id = t.customer_id AND type IN ('bug', 'complaint')
                AND created_at >= t.start_date AND created_at < t.end_date
        ) AS had_problem,
        EXISTS (
            SELECT * FROM silver_subscriptions s
            WHERE s.customer_id = t.customer_id AND s.status IN ('active', 'cancelled')
                AND s.start_date BETWEEN t.start_date AND DATE '2024-01-20'
        ) AS has_converted
    FROM first_trials t
)
SELECT plan, had_problem, count(*) AS trials, count(*) FILTER (has_converted) AS converted,
    converted / trials * 100 AS conversion_pct
FROM outcomes
GROUP BY plan, had_problem
