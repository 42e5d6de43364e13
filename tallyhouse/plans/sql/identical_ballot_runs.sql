WITH patterned AS (
    SELECT ballot_id AS id, list_sort(list(DISTINCT [candidate_oie_id, preference_num])) AS pattern
    FROM ballot_pref WHERE candidate_oie_id IS NOT NULL AND preference_num IS NOT NULL
    GROUP BY ballot_id
), island AS (
    SELECT *, row_number() OVER (PARTITION BY precinctinfo ORDER BY id)
            - row_number() OVER (PARTITION BY precinctinfo, pattern ORDER BY id) AS run
    FROM ballot LEFT JOIN patterned USING (id) WHERE precinctinfo IS NOT NULL
)
SELECT precinctinfo, min(id) AS first_ballot_id, max(id) AS last_ballot_id, count(*) AS n_ballots,
       len(pattern)::INTEGER AS n_marks
FROM island WHERE pattern IS NOT NULL
GROUP BY precinctinfo, pattern, run HAVING count(*) >= 5
