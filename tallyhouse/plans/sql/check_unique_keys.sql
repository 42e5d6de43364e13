SELECT table_name, id AS row_id, count(*) OVER same AS n_sharing, min(id) OVER same AS first_id
FROM (
    SELECT 'office_in_election' AS table_name, id, election_id || ' ' || office_id AS key
    FROM office_in_election
    UNION ALL SELECT 'party', id, party_ballot_label FROM party
    UNION ALL SELECT 'candidate_oie', id, oie_id || ' ' || candidate_id FROM candidate_oie
    UNION ALL SELECT 'ballot_pref', id, ballot_id || ' ' || candidate_oie_id FROM ballot_pref
)
WHERE key IS NOT NULL
WINDOW same AS (PARTITION BY table_name, key)
QUALIFY n_sharing > 1
