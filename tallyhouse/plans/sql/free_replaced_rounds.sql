-- uses: recount_and_merge_results
-- The second recount stores the rows of the first again, with the ids that follow theirs.
WITH ever AS (
    SELECT id, candidate_oie_id, id IN (SELECT id FROM recount_and_merge_results) AS is_current
    FROM tabulationresult
    UNION ALL
    SELECT id + if(is_second, count(*) OVER (PARTITION BY is_second), 0), candidate_oie_id, is_second
    FROM recount_and_merge_results, (VALUES (false), (true)) AS recount(is_second)
    WHERE is_new
)
SELECT k.oie_id, count(*) FILTER (is_current) AS n_rows,
       min(r.id) FILTER (is_current) AS first_id, max(r.id) FILTER (is_current) AS last_id,
       n_rows AS n_in_files, count(*) FILTER (NOT is_current) AS n_freed
FROM ever r LEFT JOIN candidate_oie k ON k.id = r.candidate_oie_id
GROUP BY k.oie_id
