SELECT subscription_id, s.customer_id, end_date, count(feedback_id) AS feedback_count,
    count(*) FILTER (type IN ('bug', 'complaint')) AS problems,
    count(*) FILTER (type IN ('bug', 'complaint') AND NOT resolved) AS open_problems,
    avg(nps_score) AS avg_nps_score
FROM silver_subscriptions s
LEFT JOIN silver_feedbacks f ON f.customer_id = s.customer_id AND created_at BETWEEN end_date - 89 AND end_date
WHERE status = 'cancelled' AND end_date IS NOT NULL
GROUP BY ALL
