SELECT plan, avg_mrr_lost, rank() OVER (ORDER BY avg_mrr_lost DESC NULLS LAST) AS position FROM conditional_aggregate
