SELECT m.id, m.ballot_id, m.preference_num, k.id AS coie_id, k.oie_id, c.election_id,
       coalesce('ballot ' || m.ballot_id, 'mark ' || m.id) AS paper
FROM ballot_pref m
JOIN candidate_oie k ON k.id = m.candidate_oie_id
JOIN office_in_election c ON c.id = k.oie_id
