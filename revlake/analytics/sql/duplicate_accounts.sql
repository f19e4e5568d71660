WITH RECURSIVE traits AS (
    SELECT customer_id, unnest(['name', 'email']) AS trait,
        lower(regexp_replace(unnest([name, email]), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS text
    FROM silver_customers
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM traits a JOIN traits b USING (trait, text) WHERE text <> ''
), reachable(customer_id, other) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION
    SELECT customer_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT r.customer_id, min(other) AS company_id, count(*) AS accounts, bool_and(status = 'churned') AS company_churned
FROM reachable r JOIN silver_customers c ON c.customer_id = other
GROUP BY ALL
