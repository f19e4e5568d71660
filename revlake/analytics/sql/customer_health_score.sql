SELECT c.customer_id,
    count(*) FILTER (age < 90 AND type IN ('bug', 'complaint')) AS recent_problems,
    count(*) FILTER (age < 90 AND sentiment = 'positive') - count(*) FILTER (age < 90 AND sentiment = 'negative')
        AS recent_net_sentiment,
    first(nps_score ORDER BY age, feedback_id DESC) FILTER (nps_score BETWEEN 0 AND 10) AS latest_nps,
    min(age) FILTER (sentiment = 'positive') AS days_since_positive,
    60 / (2 + recent_problems) + 25 * (1 + recent_net_sentiment / (2 + abs(recent_net_sentiment))) / 2
        + 3 * coalesce(latest_nps, 7) + coalesce(15 * 90 / (90 + days_since_positive), 0) AS health_score
FROM silver_customers c LEFT JOIN (
    SELECT *, DATE '2024-01-20' - created_at AS age FROM silver_feedbacks WHERE age >= 0
) f ON f.customer_id = c.customer_id
GROUP BY c.customer_id
