-- uses: check_required_and_length, check_jurisdiction_and_type
-- uses: check_unique_keys, check_foreign_keys
WITH RECURSIVE invalid AS (
    SELECT DISTINCT * FROM (
        SELECT table_name, row_id FROM check_required_and_length
        UNION ALL SELECT table_name, row_id FROM check_jurisdiction_and_type
        UNION ALL SELECT table_name, row_id FROM check_unique_keys
        UNION ALL SELECT table_name, row_id FROM check_foreign_keys)
), unsound AS (
    SELECT * FROM invalid
    UNION
    SELECT k.table_name, k.row_id
    FROM foreign_key k JOIN unsound u ON u.table_name = k.parent AND u.row_id = k.parent_id
), sizes AS (
    SELECT name,
           (SELECT count(*) FROM table_cell WHERE table_name = name AND column_no = 1) AS n_rows,
           (SELECT count(*) FROM invalid WHERE table_name = name) AS n_invalid,
           (SELECT count(*) FROM unsound WHERE table_name = name) AS n_unsound
    FROM unnest(['jurisdiction', 'office', 'election', 'office_in_election', 'candidate', 'party',
                 'candidate_oie', 'tabulationresult', 'ballot', 'ballot_pref']) names(name)
)
SELECT name AS table_name, n_rows, n_invalid, n_unsound - n_invalid AS n_dependent,
       n_rows - n_unsound AS n_clean
FROM sizes
