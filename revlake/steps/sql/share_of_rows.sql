SELECT channel, type, count(*) AS feedback_count,
    round_even(count(*) FILTER (sentiment = 'positive') / count(*) * 100 * 100, 0) / 100 AS positive_pct,
    round_even(count(*) FILTER (sentiment = 'negative') / count(*) * 100 * 100, 0) / 100 AS negative_pct,
    round_even(count(*) FILTER (resolved) / count(*) * 100 * 100, 0) / 100 AS resolution_rate_pct
FROM silver_feedbacks
GROUP BY channel, type
