SELECT table_name, row_count, coalesce(control_total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'silver_customers', count(*), sum(customer_age_days) FROM silver_customers
    UNION ALL SELECT 'silver_subscriptions', count(*), sum(mrr) FROM silver_subscriptions
    UNION ALL SELECT 'silver_feedbacks', count(*), sum(nps_score) FROM silver_feedbacks
    UNION ALL SELECT 'gold_customer_subscription', count(*), sum(mrr) FROM gold_customer_subscription
    UNION ALL SELECT 'gold_mrr_by_dimension', count(*), sum(active_mrr) FROM gold_mrr_by_dimension
    UNION ALL SELECT 'gold_churn_analysis', count(*), sum(churned_customers) FROM gold_churn_analysis
    UNION ALL SELECT 'gold_feedback_metrics', count(*), sum(feedback_count) FROM gold_feedback_metrics
) totals(table_name, row_count, control_total)
