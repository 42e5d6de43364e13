-- uses: counted_mark, closed_contest
WITH cell AS (
    SELECT election_id, oie_id, ballot_id, preference_num,
           array_to_string(list_sort(list(DISTINCT coie_id)), '|') AS ids
    FROM counted_mark SEMI JOIN closed_contest USING (oie_id)
    WHERE ballot_id IS NOT NULL GROUP BY ALL
)
SELECT election_id, oie_id, ballot_id, precinctinfo,
       r[1] AS rank1, r[2] AS rank2, r[3] AS rank3, r[4] AS rank4, r[5] AS rank5, r[6] AS rank6,
       r[7] AS rank7, r[8] AS rank8, r[9] AS rank9, r[10] AS rank10, r[11] AS rank11
FROM (SELECT election_id, oie_id, ballot_id, map(list(preference_num), list(ids)) AS r
      FROM cell GROUP BY ALL)
LEFT JOIN ballot ON ballot.id = ballot_id
