WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS entry, is_item, id,
           regexp_extract_all(lower(text), '[^[:space:][:punct:]]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) > 0
), shingles AS (
    SELECT DISTINCT entry, is_item, id, unnest(list_transform(
               range(1, len(words) - width + 2),
               lambda i: array_to_string(words[i:i + width - 1], ' ')
           )) AS shingle
    FROM texts, widths
    WHERE NOT is_item OR width = least(len(words), 5)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY entry) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT d.entry, i.id AS item_id, count(*) / i.size AS share
    FROM shingles d JOIN items i USING (shingle)
    GROUP BY d.entry, i.entry, i.id, i.size
    HAVING share >= 0.8
)
SELECT id AS doc_id, count(share) > 0 AS contaminated, coalesce(max(share), 0) AS containment,
       list_sort(list_distinct(list(item_id))) AS item_ids
FROM texts LEFT JOIN matches USING (entry)
WHERE NOT is_item
GROUP BY entry, id
