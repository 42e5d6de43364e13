-- uses: first_choice
SELECT precinctinfo, oie_id, coie_id, count(*) AS first_choices
FROM first_choice WHERE oie_id IS NOT NULL
GROUP BY ALL
