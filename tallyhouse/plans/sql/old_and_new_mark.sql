-- uses: accepted_mark
SELECT * FROM ballot_pref UNION ALL SELECT * FROM accepted_mark
