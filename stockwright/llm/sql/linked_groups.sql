-- For each row of ids, the number of its links and the smallest id that they lead to.
WITH RECURSIVE reached AS (
    SELECT row_no, id FROM ids
    UNION
    SELECT other_no, id FROM reached JOIN links USING (row_no)
)
SELECT row_no, min(id) AS component_id,
       (SELECT count(*) FROM links WHERE links.row_no = reached.row_no) AS n_links
FROM reached GROUP BY row_no
