-- uses: screen_incoming_ballots
-- Each incoming ballot with its status, if the polls before 22 October 2025 close on that day.
SELECT b.id, b.election_id, b.marks,
       if(status NOT IN ('bad_num_votes', 'bad_commit_every')
              AND e.poll_date < DATE '2025-10-22'
              AND (b.sent_at < TIMESTAMP '2025-10-22') IS NOT TRUE,
          'election_not_open', status) AS status
FROM (SELECT DISTINCT * FROM incoming_ballot) b
JOIN screen_incoming_ballots ON ballot_id = b.id
LEFT JOIN election e ON e.id = b.election_id
