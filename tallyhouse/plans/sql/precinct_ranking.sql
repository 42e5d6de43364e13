-- uses: single_ranking, closed_contest
SELECT oie_id, precinctinfo AS race, ids, in_total
FROM single_ranking SEMI JOIN closed_contest USING (oie_id) JOIN ballot ON ballot.id = ballot_id
WHERE precinctinfo IS NOT NULL
