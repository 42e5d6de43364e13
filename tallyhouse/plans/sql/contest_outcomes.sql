-- uses: race_leader
SELECT oie_id, coalesce(status, 'no_votes') AS status, round_no AS final_round, coie_id, votes,
       coalesce(total, 0) AS total
FROM closed_contest LEFT JOIN race_leader USING (oie_id)
