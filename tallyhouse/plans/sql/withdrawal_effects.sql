-- uses: withdrawal_ranking as race_ranking, race_leader
SELECT w.oie_id, w.coie_id AS withdrawn_coie_id, n.coie_id AS leader_coie_id,
       n.votes AS leader_votes, n.round_no AS final_round,
       w.coie_id <> o.coie_id AND n.coie_id IS DISTINCT FROM o.coie_id AS spoiler
FROM race_round w
JOIN race_leader o ON o.oie_id = w.oie_id AND o.race = '' AND o.place = 1
LEFT JOIN race_leader n ON n.race = w.coie_id::VARCHAR AND n.place = 1
WHERE w.race = '' AND w.round_no = 0
