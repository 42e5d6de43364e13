SELECT c.id AS oie_id, c.election_id
FROM office_in_election c JOIN office o ON o.id = c.office_id
WHERE o.state_id IS NOT NULL
