-- uses: screen_incoming_ballots
SELECT DISTINCT * FROM incoming_ballot
WHERE id IN (SELECT ballot_id FROM screen_incoming_ballots WHERE status = 'accepted')
