-- uses: table_cell
SELECT table_name, row_id, column_name, try_cast(text AS BIGINT) AS parent_id, parent, parent_kind
FROM table_cell
JOIN (VALUES ('office', 'county_id', 'jurisdiction', 'county'),
             ('office', 'city_id', 'jurisdiction', 'city'),
             ('office', 'state_id', 'jurisdiction', 'state'),
             ('office_in_election', 'office_id', 'office', NULL),
             ('office_in_election', 'election_id', 'election', NULL),
             ('candidate_oie', 'candidate_id', 'candidate', NULL),
             ('candidate_oie', 'oie_id', 'office_in_election', NULL),
             ('candidate_oie', 'party_id', 'party', NULL),
             ('ballot_pref', 'ballot_id', 'ballot', NULL),
             ('ballot_pref', 'candidate_oie_id', 'candidate_oie', NULL),
             ('tabulationresult', 'candidate_oie_id', 'candidate_oie', NULL)
     ) keys(table_name, column_name, parent, parent_kind) USING (table_name, column_name)
WHERE text IS NOT NULL
