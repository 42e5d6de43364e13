-- uses: race_round, stored_row
WITH busiest AS (
    SELECT oie_id FROM closed_contest LEFT JOIN contest_mark m USING (oie_id)
    GROUP BY oie_id ORDER BY count(m.id) DESC, oie_id LIMIT 1
)
SELECT k.oie_id, k.id AS coie_id,
       k.id NOT IN (SELECT coie_id FROM race_round WHERE is_final) AS eliminated_tf,
       r.round_no::VARCHAR AS voting_round, r.votes AS votesreceived, r.share AS pctvotesforoffice,
       (SELECT count(*) FROM stored_row SEMI JOIN busiest USING (oie_id)) AS rows_removed
FROM candidate_oie k
SEMI JOIN busiest USING (oie_id)
LEFT JOIN race_round r ON r.coie_id = k.id
