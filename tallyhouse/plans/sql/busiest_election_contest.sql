-- uses: busiest_open_election
SELECT id AS oie_id, election_id
FROM office_in_election SEMI JOIN busiest_open_election USING (election_id)
