-- Documents link if their sets of three-word shingles are 90% alike. Each gets the smallest id that links lead to.
SELECT * FROM (
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
    ), shingled AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w) AS shingle
        FROM placed
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place + 3 <= n_words OR place = 0
    ), sized AS (
        SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled
    ), linked AS (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reached.doc_id, linked.other FROM reached JOIN linked ON reached.other = linked.one
    )
    SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
    GROUP BY doc_id
)
