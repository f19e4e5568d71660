-- Every exported feedback row, with its values cleaned. Scores are not yet checked against the scale.
SELECT * REPLACE (
    coalesce(lower(regexp_replace(type, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS type,
    coalesce(lower(regexp_replace(channel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS channel,
    coalesce(lower(regexp_replace(sentiment, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), 'none') AS sentiment,
    CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d') THEN try_cast(created_at AS DATE) END AS created_at,
    CASE WHEN regexp_full_match(nps_score, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(try_cast(nps_score AS DOUBLE)) THEN try_cast(nps_score AS DOUBLE) END AS nps_score,
    coalesce(lower(regexp_replace(resolved, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        IN ('true', '1', 'yes'), false) AS resolved
)
FROM raw_feedbacks
