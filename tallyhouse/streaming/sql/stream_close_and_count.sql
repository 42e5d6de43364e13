-- uses: night_mark as ballot_pref, night_closed_contest as closed_contest
-- uses: open_contest, race_round
SELECT c.election_id, c.oie_id, c.oie_id IN (SELECT oie_id FROM closed_contest) AS ballotingclosed,
       (SELECT count(*) FROM night_ballot b
        WHERE b.election_id = c.election_id AND status = 'accepted') AS n_recorded,
       (SELECT count(*) FROM night_ballot b
        WHERE b.election_id = c.election_id AND status = 'election_not_open') AS n_too_late,
       (SELECT count(*) FROM contest_mark m WHERE m.oie_id = c.oie_id) AS n_marks,
       r.round_no AS final_round, r.coie_id AS leader_coie_id, r.votes AS leader_votes
FROM open_contest c
LEFT JOIN race_round r ON r.oie_id = c.oie_id AND r.is_final AND r.place = 1
