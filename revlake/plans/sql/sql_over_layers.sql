SELECT country, count(DISTINCT customer_id) AS customers,
    coalesce(
        (SELECT active_mrr FROM gold_mrr_by_dimension WHERE dimension = 'country' AND dimension_value = country), 0
    ) AS active_mrr,
    count(feedback_id) AS feedback_count
FROM silver_customers LEFT JOIN silver_feedbacks USING (customer_id)
GROUP BY country
