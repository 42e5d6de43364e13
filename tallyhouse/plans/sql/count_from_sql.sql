-- uses: race_round
SELECT c.election_id, c.id AS oie_id, o.office_name, k.id AS coie_id, p.candidate_name,
       k.id NOT IN (SELECT coie_id FROM race_round WHERE is_final) AS eliminated_tf,
       r.round_no::VARCHAR AS voting_round, r.votes AS votesreceived, r.share AS pctvotesforoffice
FROM candidate_oie k
SEMI JOIN closed_contest USING (oie_id)
JOIN office_in_election c ON c.id = k.oie_id
LEFT JOIN office o ON o.id = c.office_id
LEFT JOIN candidate p ON p.id = k.candidate_id
LEFT JOIN race_round r ON r.coie_id = k.id
