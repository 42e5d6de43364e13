-- uses: state_wide_contest
SELECT DISTINCT election_id, voter_id, oie_id, k.id AS coie_id
FROM incoming_ballot
JOIN state_wide_contest USING (election_id)
JOIN candidate_oie k USING (oie_id)
WHERE voter_id IS NOT NULL AND election_id IN (SELECT id FROM election WHERE NOT ballotingclosed)
