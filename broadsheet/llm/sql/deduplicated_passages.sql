WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(range(len(words) + 1)) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, IF(count(word) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM numbered
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(phrase) OVER (PARTITION BY phrase) AS times FROM windows
), judged AS (
    SELECT *, max(times) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) > 1 AS removed FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM judged
GROUP BY row_no, doc_id
