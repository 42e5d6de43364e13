-- uses: accepted_mark
-- An arriving ballot stands alone, even if recorded marks without a header carry its id.
SELECT * REPLACE ('recorded ' || ballot_id AS ballot_id) FROM ballot_pref
UNION ALL
SELECT * REPLACE ('arrived ' || ballot_id AS ballot_id) FROM accepted_mark
