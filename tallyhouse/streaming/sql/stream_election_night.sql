-- uses: old_and_new_mark as ballot_pref, open_contest, contest_mark
-- A night in which nothing is closed.
SELECT c.election_id, c.oie_id, false AS ballotingclosed,
       (SELECT count(*) FROM accepted_ballot b WHERE b.election_id = c.election_id) AS n_recorded,
       0::BIGINT AS n_too_late,
       (SELECT count(*) FROM contest_mark m WHERE m.oie_id = c.oie_id) AS n_marks,
       NULL::INTEGER AS final_round, NULL::BIGINT AS leader_coie_id, NULL::BIGINT AS leader_votes
FROM open_contest c
