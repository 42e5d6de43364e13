-- uses: single_ranking
SELECT ballot_id, oie_id, coie_id, ranks[list_position(ids, coie_id)] AS preference_num,
       count(*) AS weight
FROM (
    SELECT *, list_filter(ids, lambda id: list_contains(continuing, id))[1] AS coie_id
    FROM single_ranking
    LEFT JOIN (SELECT oie_id, list(id) AS continuing FROM candidate_oie
               WHERE eliminated_tf IS NOT TRUE GROUP BY oie_id) USING (oie_id)
)
GROUP BY ALL
