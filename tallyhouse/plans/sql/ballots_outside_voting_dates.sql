-- uses: election_ballot
SELECT ballot_id, election_id, cast_day,
       CASE WHEN cast_day IS NULL THEN 'no_time'
            WHEN poll_date IS NULL THEN 'no_poll_date'
            WHEN cast_day > poll_date THEN 'too_late'
            WHEN cast_day > earlyvotingend THEN 'between'
            ELSE 'too_early' END AS reason
FROM election_ballot
WHERE NOT coalesce(cast_day = poll_date, false)
  AND NOT coalesce(cast_day >= earlyvotingbegin AND cast_day <= earlyvotingend, false)
