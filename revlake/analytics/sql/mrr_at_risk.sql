SELECT plan, segment, sum(mrr) AS active_mrr, sum(if(at_risk, mrr, 0)) AS at_risk_mrr,
    count(DISTINCT customer_id) FILTER (at_risk) AS at_risk_customers,
    at_risk_mrr / nullif(active_mrr, 0) * 100 AS at_risk_pct
FROM (
    SELECT *, customer_id IN (
        SELECT customer_id FROM silver_feedbacks f
        WHERE type IN ('bug', 'complaint') AND NOT resolved AND DATE '2024-01-20' - f.created_at BETWEEN 0 AND 89
    ) AS at_risk
    FROM gold_customer_subscription WHERE is_active
)
GROUP BY plan, segment
