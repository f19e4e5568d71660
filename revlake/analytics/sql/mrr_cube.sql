SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(plan) = 0, 'plan', NULL), if(grouping(segment) = 0, 'segment', NULL),
        if(grouping(billing_cycle) = 0, 'billing_cycle', NULL), if(grouping(country) = 0, 'country', NULL)
    ), ''), 'all') AS grouped_by,
    plan, segment, billing_cycle, country, count(*) AS subscription_count, count(DISTINCT customer_id) AS customers,
    sum(mrr) AS total_mrr, sum(if(is_active, mrr, 0)) AS active_mrr
FROM gold_customer_subscription
GROUP BY CUBE (plan, segment, billing_cycle, country)
HAVING count(*) > 0
