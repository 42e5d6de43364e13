-- uses: counted_mark
-- Every ranking spelled out, one row each, by walking a paper's ranks in order.
WITH RECURSIVE stepped AS MATERIALIZED (
    SELECT *, max(step) OVER (PARTITION BY paper, oie_id) AS steps,
           min(preference_num) OVER (PARTITION BY paper, oie_id) = 1 AS in_total
    FROM (SELECT *, dense_rank() OVER (PARTITION BY paper, oie_id ORDER BY preference_num) AS step
          FROM counted_mark)
), walk AS (
    SELECT paper, ballot_id, oie_id, step, steps, [coie_id] AS ids, [preference_num] AS ranks
    FROM stepped WHERE preference_num = 1
    UNION ALL
    SELECT w.paper, w.ballot_id, w.oie_id, s.step, w.steps,
           list_append(w.ids, s.coie_id), list_append(w.ranks, s.preference_num)
    FROM walk w JOIN stepped s ON s.paper = w.paper AND s.oie_id = w.oie_id AND s.step = w.step + 1
)
SELECT ballot_id, oie_id, ids, ranks, true AS in_total FROM walk WHERE step = steps
UNION ALL
SELECT ballot_id, oie_id, [coie_id], [preference_num], false FROM stepped WHERE NOT in_total
