SELECT segment, sum(mrr) AS total_mrr, count(*) AS subscription_count, avg(mrr) AS avg_mrr
FROM gold_customer_subscription
GROUP BY segment
