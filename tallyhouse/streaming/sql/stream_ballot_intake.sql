-- uses: screen_incoming_ballots
SELECT ballot_id, status, if(status = 'accepted', n_marks, 0)::BIGINT AS marks_written
FROM screen_incoming_ballots
