SELECT 'jurisdiction' AS table_name, id AS row_id,
       unnest(['id', 'jurisdictionType', 'jurisdictionName', 'jurisdictionDescription',
               'contactTitle', 'contactName', 'contactEmail', 'contactPhone']) AS json_key,
       unnest([id::VARCHAR, jurisdiction_type, jurisdiction_name, jurisdiction_description,
               contact_title, contact_name, contact_email, contact_phone]) AS json_value
FROM jurisdiction
UNION ALL
SELECT 'ballot', id, unnest(['id', 'voterId', 'precinctinfo', 'castTimestamp']),
       unnest([id::VARCHAR, voter_id::VARCHAR, precinctinfo,
               strftime(cast_timestamp, '%Y-%m-%dT%H:%M:%S.%f')])
FROM ballot
