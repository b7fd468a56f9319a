-- Each document's stupid-backoff score under the trigram counts of all other documents.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM worded),
trigrams AS (
    SELECT *, lag(c, 2) OVER in_order AS a, lag(c) OVER in_order AS b
    FROM placed
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(c) OVER (PARTITION BY c) - count(c) OVER (PARTITION BY doc_id, c) AS n1,
        count(b) OVER (PARTITION BY b, c) - count(b) OVER (PARTITION BY doc_id, b, c) AS n2,
        count(a) OVER (PARTITION BY a, b, c) - count(a) OVER (PARTITION BY doc_id, a, b, c) AS n3
    FROM trigrams
),
scored AS (
    SELECT doc_id, least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS backoffs, CASE
        WHEN n3 > 0 THEN n3 / lag(n2) OVER in_order
        WHEN n2 > 0 THEN n2 / lag(n1) OVER in_order
        ELSE greatest(n1, 1) / greatest(n0, 1)
    END AS ratio
    FROM elsewhere
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(ratio) AS n_words, coalesce(sum(ln(ratio) + backoffs * ln(0.4)), 0) AS log_score,
    exp(-log_score / nullif(n_words, 0)) AS perplexity, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
