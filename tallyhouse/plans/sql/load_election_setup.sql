-- uses: parse_setup_records
-- The tables are loaded in three steps. Each sees the ids that the steps before it gave out.
WITH RECURSIVE line AS MATERIALIZED (
    SELECT line_no, target_table,
           dense_rank() OVER (ORDER BY target_table = 'candidate_oie',
                                       target_table = 'office_in_election')::INTEGER AS step,
           coalesce(CASE target_table
               WHEN 'election' THEN v['ballotingclosed'] IS NULL
               WHEN 'party' THEN coalesce(length(v['party_name']) > 80, true)
                   OR coalesce(length(v['party_ballot_label']) > 20, true)
               WHEN 'candidate' THEN coalesce(length(v['candidate_name']) > 200, true)
                   OR length(v['candidate_email']) > 200 OR length(v['candidate_phone']) > 80
               WHEN 'office' THEN length(v['office_name']) > 80
                   OR list_count([v['county_id'], v['city_id'], v['state_id']]) <> 1
               WHEN 'office_in_election' THEN v['election_id'] IS NULL
               ELSE v['eliminated_tf'] IS NULL OR v['filed_date'] IS NULL
                   OR v['candidate_type'] NOT IN ('printed', 'write-in')
           END, false) AS invalid,
           list_filter(['county ' || v['county_id'], 'city ' || v['city_id'],
                        'state ' || v['state_id'], 'office ' || v['office_id'],
                        if(target_table = 'office', NULL, 'election ' || v['election_id']),
                        'candidate ' || v['candidate_id'], 'party ' || v['party_id'],
                        'office_in_election ' || v['oie_id']],
                       lambda parent: parent IS NOT NULL) AS parents,
           coalesce('label ' || v['party_ballot_label'],
                    'contest ' || v['election_id'] || ' ' || v['office_id'],
                    'candidacy ' || v['oie_id'] || ' ' || v['candidate_id'],
                    'line ' || line_no) AS key
    FROM (SELECT line_no, target_table, map(list(column_name), list(value_text)) AS v
          FROM parse_setup_records GROUP BY ALL)
), stored AS MATERIALIZED (
    SELECT jurisdiction_type AS kind, id, NULL::VARCHAR AS key FROM jurisdiction
    UNION ALL SELECT 'election', id, NULL FROM election
    UNION ALL SELECT 'party', id, 'label ' || party_ballot_label FROM party
    UNION ALL SELECT 'candidate', id, NULL FROM candidate
    UNION ALL SELECT 'office', id, NULL FROM office
    UNION ALL SELECT 'office_in_election', id, 'contest ' || election_id || ' ' || office_id
              FROM office_in_election
    UNION ALL SELECT 'candidate_oie', id, 'candidacy ' || oie_id || ' ' || candidate_id
              FROM candidate_oie
), progress AS (
    SELECT 0 AS step, coalesce(list(kind || ' ' || id), []) AS known,
           []::STRUCT(line_no BIGINT, status VARCHAR, new_id BIGINT)[] AS verdicts
    FROM stored WHERE kind || ' ' || id IN (SELECT unnest(parents) FROM line)
    UNION ALL
    SELECT step, list_concat(any_value(known), list(target_table || ' ' || new_id)),
           list({line_no: line_no, status: status, new_id: new_id})
    FROM (
        SELECT *, if(status = 'loaded', last_id + row_number() OVER (
                      PARTITION BY target_table, status ORDER BY line_no), NULL) AS new_id
        FROM (
            SELECT l.step, line_no, target_table, known, coalesce(last_id, 0) AS last_id,
                   CASE WHEN invalid THEN 'invalid'
                        WHEN NOT list_has_all(known, parents) THEN 'orphan'
                        WHEN l.key IN (SELECT key FROM stored) OR line_no > min(line_no) OVER (
                            PARTITION BY l.key, invalid, list_has_all(known, parents))
                            THEN 'duplicate'
                        ELSE 'loaded' END AS status
            FROM progress p
            JOIN line l ON l.step = p.step + 1
            LEFT JOIN (SELECT kind, max(id) AS last_id FROM stored GROUP BY kind) s
              ON s.kind = l.target_table
        )
    )
    GROUP BY step
)
SELECT DISTINCT line_no, target_table, coalesce(status, 'unreadable') AS status, new_id
FROM setup_feed
LEFT JOIN (SELECT unnest(verdicts, recursive := true) FROM progress) USING (line_no)
