SELECT c.id AS oie_id, c.election_id
FROM office_in_election c JOIN election e ON e.id = c.election_id
WHERE NOT e.ballotingclosed
