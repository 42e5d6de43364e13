SELECT e.id AS election_id, k.oie_id, k.id AS coie_id, office_name, candidate_name,
       party_ballot_label, candidate_type,
       count(*) OVER (PARTITION BY k.oie_id) AS n_in_contest,
       count(DISTINCT k.oie_id) OVER (PARTITION BY e.id) AS n_contests
FROM candidate_oie k
JOIN office_in_election c ON c.id = k.oie_id
JOIN election e ON e.id = c.election_id
LEFT JOIN office o ON o.id = c.office_id
LEFT JOIN candidate person ON person.id = k.candidate_id
LEFT JOIN party p ON p.id = k.party_id
