-- uses: busiest_open_election
SELECT * FROM incoming_ballot SEMI JOIN busiest_open_election USING (election_id)
