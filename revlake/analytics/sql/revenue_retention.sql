SELECT now.month_end, count(*) AS former_customers, sum(former.level)::DOUBLE AS former_mrr,
    sum(now.level)::DOUBLE AS current_mrr, current_mrr / former_mrr * 100 AS net_retention_pct,
    sum(least(now.level, former.level))::DOUBLE / former_mrr * 100 AS gross_retention_pct
FROM customer_levels now JOIN customer_levels former
    ON former.customer_id = now.customer_id AND former.month_end = last_day(now.month_end - INTERVAL 1 YEAR)
WHERE former.level > 0 AND now.month_end >= DATE '2022-01-01'
GROUP BY now.month_end
