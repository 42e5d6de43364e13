-- uses: contest_mark
SELECT * FROM contest_mark WHERE preference_num BETWEEN 1 AND 11
