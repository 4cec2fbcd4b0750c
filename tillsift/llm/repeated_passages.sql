WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, md5_number(string_agg(word, ' ') OVER (
               PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
           )) AS content
    FROM words
), judged AS (
    SELECT *, coalesce(place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY content) < doc_id,
                       false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged
)
SELECT texts.doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no)
GROUP BY row_no, texts.doc_id
