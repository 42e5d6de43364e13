-- uses: contest_mark
SELECT DISTINCT ballot_id, election_id, b.* EXCLUDE (id), e.* EXCLUDE (id),
       cast_timestamp::DATE AS cast_day
FROM contest_mark JOIN ballot b ON b.id = ballot_id JOIN election e ON e.id = election_id
