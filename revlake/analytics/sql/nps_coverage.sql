SELECT segment, count(*) AS customers, count(latest_nps) AS respondents, respondents / customers * 100 AS coverage_pct,
    count(*) FILTER (latest_nps >= 9) AS promoters, count(*) FILTER (latest_nps <= 6) AS detractors,
    (promoters - detractors) / nullif(respondents, 0) * 100 AS nps
FROM silver_customers JOIN customer_health_score USING (customer_id)
GROUP BY segment
