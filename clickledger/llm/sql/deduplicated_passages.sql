WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT document, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
               PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
           ) AS phrase
    FROM placed
), marked AS (
    SELECT *, place + 34 <= n_words AND count(*) OVER (PARTITION BY phrase) > 1 AS recurs
    FROM windows
), kept AS (
    SELECT document, place, word
    FROM marked
    QUALIFY NOT bool_or(recurs) OVER (PARTITION BY document ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, len(words) AS n_words, len(words) - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (document)
GROUP BY document, doc_id, len(words)
