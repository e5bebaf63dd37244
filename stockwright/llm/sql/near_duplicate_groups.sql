-- The overlap of all pairs of documents that share a shingle, and the closure of their links.
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           list_distinct([array_to_string(words[i:i + 4], ' ')
                          FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]) AS shingles
    FROM texts
), postings AS (
    SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT one.row_no, other.row_no AS other_no
    FROM postings AS one JOIN postings AS other ON one.shingle = other.shingle AND one.row_no <> other.row_no
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
), ids AS (
    SELECT row_no, doc_id AS id FROM sets
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN ($linked_groups) USING (row_no)
