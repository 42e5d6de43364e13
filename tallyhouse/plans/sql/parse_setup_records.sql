WITH target AS (
    SELECT target_table, unnest(names) AS column_name, kind
    FROM (VALUES ('election', ['earlyvotingbegin', 'earlyvotingend', 'poll_date'], 'date'),
                 ('election', ['ballotingclosed'], 'boolean'),
                 ('party', ['party_name', 'party_ballot_label'], 'string'),
                 ('candidate', ['candidate_name', 'candidate_email', 'candidate_phone'], 'string'),
                 ('office', ['office_name'], 'string'),
                 ('office', ['county_id', 'city_id', 'state_id', 'election_id'], 'bigint'),
                 ('office', ['positions_num'], 'int'),
                 ('office_in_election', ['office_id', 'election_id'], 'bigint'),
                 ('office_in_election', ['quantity'], 'int'),
                 ('candidate_oie', ['candidate_id', 'oie_id', 'party_id'], 'bigint'),
                 ('candidate_oie', ['eliminated_tf'], 'boolean'),
                 ('candidate_oie', ['filed_date'], 'date'),
                 ('candidate_oie', ['candidate_type'], 'string')) t(target_table, names, kind)
), line AS (
    SELECT DISTINCT line_no, target_table, if(json_valid(payload), payload, 'null') AS payload
    FROM setup_feed
), cell AS (
    SELECT *, json_type(payload, '$.' || column_name) AS found,
           json_extract_string(payload, '$.' || column_name) AS raw
    FROM line JOIN target USING (target_table) WHERE json_type(payload) = 'OBJECT'
)
SELECT line_no, target_table, column_name,
       CASE WHEN found IS NULL THEN CASE column_name WHEN 'quantity' THEN '1'
                                                     WHEN 'candidate_type' THEN 'printed' END
            WHEN (kind, found) IN (('string', 'VARCHAR'), ('boolean', 'BOOLEAN')) THEN raw
            WHEN kind = 'bigint' AND found LIKE '%BIGINT' THEN try_cast(raw AS BIGINT)::VARCHAR
            WHEN kind = 'int' AND found LIKE '%BIGINT' THEN try_cast(raw AS INTEGER)::VARCHAR
            WHEN kind = 'date' AND regexp_full_match(raw, '[0-9]{2} [A-Za-z]{3} [0-9]{4}')
                 AND raw NOT LIKE '%0000' THEN try_strptime(raw, '%d %b %Y')::DATE::VARCHAR
       END AS value_text,
       found IS NULL AS omitted
FROM cell
QUALIFY bool_and(found IS NULL OR found = 'NULL' OR value_text IS NOT NULL)
        OVER (PARTITION BY line_no)
