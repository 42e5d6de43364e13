-- uses: contest_mark
SELECT * FROM contest_mark WHERE preference_num >= 1
