-- uses: race_round
SELECT l.oie_id, f.coie_id AS first_leader_coie_id, l.coie_id AS leader_coie_id,
       r.coie_id AS runner_up_coie_id, l.votes - coalesce(r.votes, 0) AS margin,
       100::DOUBLE * margin / l.total AS margin_pct, s.votes < f.votes AS came_from_behind
FROM race_round l
JOIN race_round f ON f.oie_id = l.oie_id AND f.round_no = 0 AND f.place = 1
JOIN race_round s ON s.coie_id = l.coie_id AND s.round_no = 0
LEFT JOIN race_round r ON r.oie_id = l.oie_id AND r.is_final AND r.place = 2
WHERE l.is_final AND l.place = 1
