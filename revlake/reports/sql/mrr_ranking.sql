SELECT dimension, dimension_value, total_mrr, active_mrr,
    rank() OVER (PARTITION BY dimension ORDER BY active_mrr DESC) AS position
FROM gold_mrr_by_dimension
WHERE dimension <> 'country'
