-- The subscriptions that run on at least one day. stop_date is the first day without service.
SELECT *, coalesce(end_date, DATE 'infinity') AS stop_date, mrr::DECIMAL(18, 6) AS amount
FROM silver_subscriptions
WHERE start_date < stop_date AND (status = 'active' OR status = 'cancelled' AND end_date IS NOT NULL)
