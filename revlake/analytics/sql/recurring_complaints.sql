SELECT plan, row_number() OVER (PARTITION BY plan ORDER BY customers DESC, mentions DESC, phrase) AS position,
    phrase, customers, mentions
FROM (
    SELECT plan, trim(regexp_replace(lower(message), '[\t-\r\x85\pZ]+', ' ', 'g'), ' ') AS phrase,
        count(DISTINCT customer_id) AS customers, count(*) AS mentions
    FROM silver_feedbacks JOIN silver_customers USING (customer_id)
    WHERE type = 'complaint' AND phrase <> ''
    GROUP BY ALL
)
QUALIFY position <= 10
