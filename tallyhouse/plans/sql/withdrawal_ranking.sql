-- uses: single_ranking, closed_contest
-- The real count, as race '', and one race for each candidacy that heads a ranking.
WITH closed AS (FROM single_ranking SEMI JOIN closed_contest USING (oie_id))
SELECT oie_id, '' AS race, ids, in_total FROM closed
UNION ALL
SELECT oie_id, withdrawn::VARCHAR, list_filter(ids, lambda id: id <> withdrawn), in_total
FROM closed JOIN (SELECT DISTINCT oie_id, ids[1] AS withdrawn FROM closed) USING (oie_id)
