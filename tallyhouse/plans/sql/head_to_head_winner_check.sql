-- uses: head_to_head, race_leader
WITH champion AS (
    SELECT oie_id, id AS pairwise_coie_id FROM candidate_oie k
    WHERE (SELECT count(*) FROM head_to_head WHERE coie_id = k.id AND n_for > n_against)
        = (SELECT count(*) - 1 FROM candidate_oie r WHERE r.oie_id = k.oie_id)
)
SELECT oie_id, pairwise_coie_id, if(status = 'decided', coie_id, NULL) AS winner_coie_id,
       CASE WHEN pairwise_coie_id IS NULL THEN 'no_pairwise_winner'
            WHEN status <> 'decided' THEN 'undecided'
            WHEN coie_id = pairwise_coie_id THEN 'same'
            ELSE 'different' END AS verdict
FROM race_leader LEFT JOIN champion USING (oie_id) WHERE place = 1
