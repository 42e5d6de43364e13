-- uses: election_ballot
SELECT election_id, voter_id, count(*) AS n_ballots, count(DISTINCT precinctinfo) AS n_precincts,
       first(ballot_id ORDER BY cast_timestamp NULLS LAST, ballot_id) AS first_ballot_id
FROM election_ballot WHERE voter_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
