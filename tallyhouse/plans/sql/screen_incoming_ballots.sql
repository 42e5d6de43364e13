-- uses: gate_ballot_intake
WITH arrived AS (
    SELECT *, count(*) AS n_deliveries FROM incoming_ballot GROUP BY ALL
), checked AS (
    SELECT m.id, count(*) > count(DISTINCT coie_id) AS repeated,
           bool_or(c.election_id IS DISTINCT FROM m.election_id) AS off_slate
    FROM (SELECT id, election_id, unnest(marks).candidate_oie_id AS coie_id FROM arrived) m
    LEFT JOIN candidate_oie k ON k.id = m.coie_id
    LEFT JOIN office_in_election c ON c.id = k.oie_id
    WHERE coie_id IS NOT NULL
    GROUP BY m.id
)
SELECT a.id AS ballot_id,
       CASE WHEN NOT g.ok THEN g.reason
            WHEN a.id IN (SELECT id FROM ballot) THEN 'already_recorded'
            WHEN off_slate THEN 'off_slate'
            WHEN repeated THEN 'repeated_candidacy'
            ELSE 'accepted' END AS status,
       n_deliveries, coalesce(len(marks), 0)::INTEGER AS n_marks
FROM arrived a
JOIN gate_ballot_intake g
  ON g.load_id IS NOT DISTINCT FROM a.load_id
 AND g.election_id IS NOT DISTINCT FROM a.election_id
 AND g.num_votes IS NOT DISTINCT FROM a.num_votes
 AND g.commit_every IS NOT DISTINCT FROM a.commit_every
LEFT JOIN checked ON checked.id = a.id
