-- uses: round_vote
SELECT oie_id, round_no, coie_id AS from_coie_id, next_coie_id AS to_coie_id, count(*) AS votes
FROM round_vote
WHERE NOT is_final AND coie_id IS DISTINCT FROM next_coie_id
GROUP BY ALL
