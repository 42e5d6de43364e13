SELECT election_id, voter_id, count(DISTINCT id) AS n_ballots, min(id) AS lowest_ballot_id,
       min(cast_timestamp) AS first_cast, max(cast_timestamp) AS last_cast
FROM incoming_ballot WHERE election_id IS NOT NULL AND voter_id IS NOT NULL
GROUP BY ALL HAVING n_ballots > 1
