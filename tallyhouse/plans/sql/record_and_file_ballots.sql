-- uses: accepted_mark as ballot_pref, file_marks
FROM file_marks
