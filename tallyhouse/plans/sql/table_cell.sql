-- Every value of the recorded tables as JSON, one row each.
SELECT table_name, row_id, unnest(json_keys(record)) AS column_name,
       generate_subscripts(json_keys(record), 1)::INTEGER AS column_no,
       unnest(json_extract_string(record, '$.*')) AS text,
       unnest(json_type(record, '$.*')) AS kind
FROM (
    SELECT 'jurisdiction' AS table_name, id AS row_id, to_json(t) AS record FROM jurisdiction t
    UNION ALL SELECT 'office', id, to_json(t) FROM office t
    UNION ALL SELECT 'election', id, to_json(t) FROM election t
    UNION ALL SELECT 'office_in_election', id, to_json(t) FROM office_in_election t
    UNION ALL SELECT 'candidate', id, to_json(t) FROM candidate t
    UNION ALL SELECT 'party', id, to_json(t) FROM party t
    UNION ALL SELECT 'candidate_oie', id, to_json(t) FROM candidate_oie t
    UNION ALL SELECT 'tabulationresult', id, to_json(t) FROM tabulationresult t
    UNION ALL SELECT 'ballot', id, to_json(t) FROM ballot t
    UNION ALL SELECT 'ballot_pref', id, to_json(t) FROM ballot_pref t
)
