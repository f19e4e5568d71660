-- A spell starts on a start date whose eve is not covered, and stops on the next stop date that is not covered.
WITH starts AS (
    SELECT DISTINCT customer_id, start_date AS spell_start FROM service_periods p
    WHERE NOT EXISTS (
        SELECT * FROM service_periods o
        WHERE o.customer_id = p.customer_id AND o.start_date < p.start_date AND o.stop_date >= p.start_date
    )
), stops AS (
    SELECT customer_id, stop_date FROM service_periods p
    WHERE NOT EXISTS (
        SELECT * FROM service_periods o
        WHERE o.customer_id = p.customer_id AND o.start_date <= p.stop_date AND o.stop_date > p.stop_date
    )
), spells AS (
    SELECT customer_id, spell_start, min(stop_date) FILTER (stop_date > spell_start) AS spell_stop,
        max(stop_date) FILTER (stop_date < spell_start) AS previous_stop
    FROM starts JOIN stops USING (customer_id) GROUP BY ALL
)
SELECT customer_id, spell_start, nullif(spell_stop, DATE 'infinity') AS spell_end, count(*) AS subscriptions,
    spell_start - previous_stop AS gap_days
FROM spells JOIN service_periods USING (customer_id)
WHERE start_date >= spell_start AND start_date < spell_stop
GROUP BY ALL
