WITH settled AS (
    SELECT customer_id, plan, status = 'churned' AS churned FROM silver_customers WHERE status IN ('active', 'churned')
), cells AS (
    SELECT plan, type,
        count(DISTINCT customer_id) FILTER (churned) AS a, count(DISTINCT customer_id) FILTER (NOT churned) AS b,
        (SELECT count(*) FROM settled o WHERE o.plan = s.plan AND o.churned) - a AS c,
        (SELECT count(*) FROM settled o WHERE o.plan = s.plan AND NOT o.churned) - b AS d
    FROM settled s JOIN silver_feedbacks USING (customer_id)
    GROUP BY plan, type
)
SELECT plan, type, a + b AS senders, a AS churned_senders, c + d AS non_senders, c AS churned_non_senders,
    if(c = 0, NULL, (a / (a + b)) / (c / (c + d))) AS lift,
    (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b)::DOUBLE * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM cells
