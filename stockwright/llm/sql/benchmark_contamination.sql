-- Every run of words of every document, compared with every window of the benchmark.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME
          SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark)
), runs AS (
    SELECT row_no, is_item, item_id, width, len(words) AS n_words,
           unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0)
), hit_words AS (
    SELECT passage.row_no, item.item_id, unnest(range(passage.start, passage.start + passage.width)) AS word_no
    FROM runs AS passage JOIN runs AS item USING (phrase)
    WHERE NOT passage.is_item AND item.is_item AND item.width = least(item.n_words, 10)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hit_words GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
