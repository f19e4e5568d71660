-- Every customer's revenue at every month end.
SELECT customer_id, month_end, sum(if(start_date <= month_end AND stop_date > month_end, amount, 0)) AS level
FROM (SELECT *, unnest((SELECT list(month_end) FROM month_ends)) AS month_end FROM service_periods)
GROUP BY ALL
