-- uses: busiest_election_ballot as incoming_ballot, busiest_election_contest as closed_contest
-- uses: old_and_new_mark as ballot_pref, race_round, run_election
WITH candidacy AS (
    SELECT id AS coie_id, oie_id, eliminated_tf,
           oie_id IN (SELECT oie_id FROM closed_contest) AS is_counted
    FROM candidate_oie
), figure AS (
    SELECT candidate_oie_id AS coie_id, 1 AS mark FROM ballot_pref
    UNION ALL BY NAME SELECT coie_id, 1 AS result, votes FROM race_round
    UNION ALL BY NAME SELECT coie_id, 1 AS result, votesreceived AS votes
        FROM tabulationresult JOIN candidacy ON coie_id = candidate_oie_id WHERE NOT is_counted
    UNION ALL BY NAME SELECT coie_id, 1 AS flag FROM candidacy WHERE if(
        is_counted, coie_id NOT IN (SELECT coie_id FROM race_round WHERE is_final), eliminated_tf)
    UNION ALL BY NAME SELECT coie_id, 1 AS reported FROM run_election
)
SELECT e.id AS election_id, c.id AS oie_id,
       chosen, chosen OR e.ballotingclosed AS ballotingclosed,
       count(mark) AS n_marks, count(result) AS n_results,
       coalesce(sum(votes), 0)::BIGINT AS sum_votes,
       count(flag) AS n_eliminated, count(reported) AS n_reported
FROM (SELECT *, id IN (FROM busiest_open_election) AS chosen FROM election) e
LEFT JOIN office_in_election c ON c.election_id = e.id
LEFT JOIN candidacy k ON k.oie_id = c.id
LEFT JOIN figure USING (coie_id)
GROUP BY e.id, c.id, chosen, e.ballotingclosed
