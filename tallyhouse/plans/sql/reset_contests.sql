-- uses: closed_contest, stored_row
SELECT oie_id, chosen, if(chosen, n_rows, 0) AS rows_removed, if(chosen, n_flags, 0) AS flags_cleared,
       if(chosen, 0, n_rows) AS rows_left, if(chosen, 0, n_flags) AS flags_left
FROM (
    SELECT c.id AS oie_id,
           c.id IN (SELECT oie_id FROM closed_contest WHERE poll_date >= '2025-01-01') AS chosen,
           (SELECT count(*) FROM stored_row r WHERE r.oie_id = c.id) AS n_rows,
           (SELECT count(*) FROM candidate_oie k WHERE k.oie_id = c.id AND eliminated_tf) AS n_flags
    FROM office_in_election c
)
