-- uses: round_vote
SELECT oie_id, round_no, precinctinfo, coie_id, count(*) AS votes
FROM round_vote LEFT JOIN ballot ON ballot.id = ballot_id
WHERE coie_id IS NOT NULL
GROUP BY ALL
