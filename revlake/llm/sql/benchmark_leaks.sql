-- The documents that hold 80% or more of the five-word shingles of a benchmark item.
SELECT * FROM (
    WITH worded AS (
        SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
        FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
    ), placed AS (
        SELECT doc_id, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded
    ), shingled AS (
        SELECT DISTINCT doc_id, item_id, concat_ws(
            ' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w
        ) AS shingle
        FROM placed
        WINDOW w AS (PARTITION BY doc_id, item_id ORDER BY place)
        QUALIFY place + 5 <= n_words
    ), sought AS (
        SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS item_shingles
        FROM shingled WHERE item_id IS NOT NULL
    )
    SELECT doc_id, sought.item_id, item_shingles, count(*) AS shared_shingles, count(*) / item_shingles AS containment
    FROM shingled JOIN sought USING (shingle)
    WHERE doc_id IS NOT NULL
    GROUP BY doc_id, sought.item_id, item_shingles
    HAVING 100 * count(*) >= 80 * item_shingles
)
