SELECT load_id, election_id, num_votes, commit_every, reason IS NULL AS ok, reason, n_ballots
FROM (
    SELECT *,
           CASE WHEN coalesce(num_votes, 0) < 1 THEN 'bad_num_votes'
                WHEN coalesce(commit_every, 0) < 1 THEN 'bad_commit_every'
                WHEN NOT EXISTS (FROM election e WHERE e.id = l.election_id AND NOT ballotingclosed)
                    THEN 'election_not_open'
                WHEN NOT EXISTS (FROM office_in_election c JOIN candidate_oie k ON k.oie_id = c.id
                                 WHERE c.election_id = l.election_id) THEN 'no_candidates'
           END AS reason
    FROM (SELECT load_id, election_id, num_votes, commit_every, count(DISTINCT id) AS n_ballots
          FROM incoming_ballot GROUP BY ALL) l
)
