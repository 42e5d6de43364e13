-- uses: election_ballot
SELECT election_id, precinctinfo, cast_day, count(*) AS n_ballots,
       sum(count(*)) OVER (PARTITION BY election_id, precinctinfo ORDER BY cast_day)::BIGINT
           AS running_ballots,
       coalesce(bool_or(cast_day BETWEEN earlyvotingbegin AND earlyvotingend), false) AS early
FROM election_ballot WHERE cast_day IS NOT NULL
GROUP BY election_id, precinctinfo, cast_day
