SELECT id AS ballot_id, 110 + row_number() OVER (ORDER BY cast_timestamp NULLS LAST, id) AS voter_no
FROM ballot
