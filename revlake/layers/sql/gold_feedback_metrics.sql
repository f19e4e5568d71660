SELECT dimension, dimension_value, count(*) AS feedback_count,
    round_even(avg(nps_score) * 100, 0) / 100 AS avg_nps_score,
    round_even(sum((nps_score >= 9)::INT) / count(nps_score) * 100 * 100, 0) / 100 AS promoters_pct,
    round_even(sum((nps_score <= 6)::INT) / count(nps_score) * 100 * 100, 0) / 100 AS detractors_pct,
    round_even(sum((nps_score >= 9)::INT - (nps_score <= 6)::INT) / count(nps_score) * 100 * 100, 0) / 100 AS nps_calc,
    round_even(count(*) FILTER (sentiment = 'positive') / count(*) * 100 * 100, 0) / 100 AS positive_pct,
    round_even(count(*) FILTER (sentiment = 'negative') / count(*) * 100 * 100, 0) / 100 AS negative_pct,
    round_even(count(*) FILTER (resolved) / count(*) * 100 * 100, 0) / 100 AS resolution_rate_pct
FROM (
    SELECT unnest(['channel', 'type', 'plan', 'segment']) AS dimension,
        unnest([channel, type, plan, segment]) AS dimension_value, nps_score, sentiment, resolved
    FROM silver_feedbacks LEFT JOIN silver_customers USING (customer_id)
)
GROUP BY ALL
