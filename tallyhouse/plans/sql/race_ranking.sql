-- uses: single_ranking, closed_contest
-- The rankings to count. `race` tells apart several counts of one contest.
SELECT oie_id, '' AS race, ids, in_total FROM single_ranking SEMI JOIN closed_contest USING (oie_id)
