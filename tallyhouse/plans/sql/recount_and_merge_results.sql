-- uses: race_round, stored_row
SELECT id, candidate_oie_id, voting_round, votesreceived, pctvotesforoffice, false AS is_new
FROM stored_row
ANTI JOIN (FROM closed_contest SEMI JOIN contest_mark USING (oie_id)) USING (oie_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_row)
           + row_number() OVER (ORDER BY oie_id, round_no, coie_id),
       coie_id, round_no::VARCHAR, votes, share, true
FROM race_round
