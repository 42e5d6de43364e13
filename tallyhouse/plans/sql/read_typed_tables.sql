-- uses: table_cell
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no, count(row_id) AS n_rows,
       count(row_id) - count(text) AS n_null,
       (max(length(text)) FILTER (data_type = 'VARCHAR'))::INTEGER AS max_length
FROM information_schema.columns LEFT JOIN table_cell USING (table_name, column_name)
WHERE table_name IN ('jurisdiction', 'office', 'election', 'office_in_election', 'candidate',
                     'party', 'candidate_oie', 'tabulationresult', 'ballot', 'ballot_pref')
GROUP BY table_name, column_name, ordinal_position
