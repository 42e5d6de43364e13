-- uses: round_decision, closed_contest
SELECT coie_id, oie_id, if(reason IS NULL, flag, true) AS eliminated_tf, reason
FROM (
    SELECT k.id AS coie_id, k.oie_id, k.eliminated_tf AS flag,
           CASE WHEN d.oie_id IS NULL OR k.eliminated_tf THEN NULL
                WHEN t.coie_id IS NULL THEN 'no_votes'
                WHEN d.decision = 'eliminate' AND t.numvotes = d.lowest_votes THEN 'last_place'
           END AS reason
    FROM candidate_oie k
    LEFT JOIN (FROM round_decision SEMI JOIN closed_contest USING (oie_id)) d ON d.oie_id = k.oie_id
    LEFT JOIN effective_tally t ON t.coie_id = k.id
)
