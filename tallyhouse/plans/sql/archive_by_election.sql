WITH contest AS (
    SELECT * FROM office_in_election WHERE election_id IN (SELECT id FROM election)
), candidacy AS (
    SELECT k.*, election_id FROM candidate_oie k JOIN contest c ON c.id = k.oie_id
), mark AS (
    SELECT m.*, election_id FROM ballot_pref m JOIN candidacy k ON k.id = m.candidate_oie_id
), named(table_name, id, election_id) AS (
    SELECT 'election', id, id FROM election
    UNION SELECT 'office_in_election', id, election_id FROM contest
    UNION SELECT 'office', office_id, election_id FROM contest
    UNION SELECT 'candidate_oie', id, election_id FROM candidacy
    UNION SELECT 'candidate', candidate_id, election_id FROM candidacy
    UNION SELECT 'party', party_id, election_id FROM candidacy
    UNION SELECT 'ballot_pref', id, election_id FROM mark
    UNION SELECT 'ballot', ballot_id, election_id FROM mark
    UNION SELECT 'tabulationresult', r.id, election_id
          FROM tabulationresult r JOIN candidacy k ON k.id = r.candidate_oie_id
    UNION SELECT 'jurisdiction', unnest([county_id, city_id, state_id]), c.election_id
          FROM office o JOIN contest c ON c.office_id = o.id
), stored(table_name, id) AS (
    SELECT 'jurisdiction', id FROM jurisdiction
    UNION ALL SELECT 'office', id FROM office
    UNION ALL SELECT 'election', id FROM election
    UNION ALL SELECT 'office_in_election', id FROM office_in_election
    UNION ALL SELECT 'candidate', id FROM candidate
    UNION ALL SELECT 'party', id FROM party
    UNION ALL SELECT 'candidate_oie', id FROM candidate_oie
    UNION ALL SELECT 'tabulationresult', id FROM tabulationresult
    UNION ALL SELECT 'ballot', id FROM ballot
    UNION ALL SELECT 'ballot_pref', id FROM ballot_pref
), archived AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, id) AS n_sets
    FROM stored LEFT JOIN named USING (table_name, id)
    UNION ALL BY NAME
    SELECT election_id,
           unnest(['jurisdiction', 'office', 'election', 'office_in_election', 'candidate', 'party',
                   'candidate_oie', 'tabulationresult', 'ballot', 'ballot_pref']) AS table_name
    FROM (SELECT id AS election_id FROM election UNION ALL SELECT NULL)
)
SELECT election_id, table_name, count(id) AS n_rows, count(id) FILTER (n_sets > 1) AS n_shared,
       min(id) AS min_id, max(id) AS max_id
FROM archived GROUP BY ALL
