-- uses: old_and_new_mark as ballot_pref, open_contest as closed_contest
-- uses: freshly_stored_row as stored_row, results_report
SELECT * EXCLUDE (row_no) FROM results_report SEMI JOIN closed_contest USING (election_id)
