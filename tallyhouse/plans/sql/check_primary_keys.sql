WITH version(table_name, key_value, n) AS (
    SELECT 'jurisdiction', id, n
    FROM (SELECT *, count(*) AS n FROM jurisdiction GROUP BY ALL)
    UNION ALL
    SELECT 'office', id, n
    FROM (SELECT *, count(*) AS n FROM office GROUP BY ALL)
    UNION ALL
    SELECT 'election', id, n
    FROM (SELECT *, count(*) AS n FROM election GROUP BY ALL)
    UNION ALL
    SELECT 'office_in_election', id, n
    FROM (SELECT *, count(*) AS n FROM office_in_election GROUP BY ALL)
    UNION ALL
    SELECT 'candidate', id, n
    FROM (SELECT *, count(*) AS n FROM candidate GROUP BY ALL)
    UNION ALL
    SELECT 'party', id, n
    FROM (SELECT *, count(*) AS n FROM party GROUP BY ALL)
    UNION ALL
    SELECT 'candidate_oie', id, n
    FROM (SELECT *, count(*) AS n FROM candidate_oie GROUP BY ALL)
    UNION ALL
    SELECT 'tabulationresult', id, n
    FROM (SELECT *, count(*) AS n FROM tabulationresult GROUP BY ALL)
    UNION ALL
    SELECT 'ballot', id, n
    FROM (SELECT *, count(*) AS n FROM ballot GROUP BY ALL)
    UNION ALL
    SELECT 'ballot_pref', id, n
    FROM (SELECT *, count(*) AS n FROM ballot_pref GROUP BY ALL)
    UNION ALL
    SELECT 'incoming_ballot', id, n
    FROM (SELECT *, count(*) AS n FROM incoming_ballot GROUP BY ALL)
    UNION ALL
    SELECT 'setup_feed', line_no, n
    FROM (SELECT *, count(*) AS n FROM setup_feed GROUP BY ALL)
)
SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS rule_name,
       sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM version GROUP BY table_name, key_value HAVING sum(n) > 1 OR key_value IS NULL
