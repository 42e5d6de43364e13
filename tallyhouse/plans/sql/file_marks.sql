SELECT c.election_id, count(*) AS n_marks, count(DISTINCT m.ballot_id) AS n_ballots,
       min(m.id) AS first_mark_id, max(m.id) AS last_mark_id
FROM ballot_pref m
LEFT JOIN candidate_oie k ON k.id = m.candidate_oie_id
LEFT JOIN office_in_election c ON c.id = k.oie_id
GROUP BY c.election_id
