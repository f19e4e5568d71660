-- Every row of the wide table, once for each of its four dimensions.
SELECT unnest(['plan', 'segment', 'billing_cycle', 'country']) AS dimension,
    unnest([plan, segment, billing_cycle, country]) AS dimension_value,
    mrr::DECIMAL(18, 6) AS amount, *
FROM gold_customer_subscription
