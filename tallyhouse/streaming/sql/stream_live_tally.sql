-- uses: recorded_or_arrived_mark as ballot_pref, effective_tally, open_contest
SELECT * EXCLUDE (row_no) FROM effective_tally SEMI JOIN open_contest USING (oie_id)
