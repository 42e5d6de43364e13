-- uses: contest_mark
SELECT *, 100::DOUBLE * first_choices / sum(first_choices) OVER (PARTITION BY election_id) AS pct
FROM (
    SELECT election_id, party_id, party_ballot_label, count(*) AS first_choices,
           count(*) FILTER (candidate_type = 'write-in') AS write_in_choices,
           count(DISTINCT m.oie_id) AS n_contests
    FROM contest_mark m
    JOIN candidate_oie k ON k.id = m.coie_id
    LEFT JOIN party p ON p.id = k.party_id
    WHERE preference_num = 1
    GROUP BY ALL
)
