-- uses: first_choice
WITH cell AS (
    SELECT oie_id, precinctinfo, coie_id, count(*) AS observed FROM first_choice
    WHERE oie_id IS NOT NULL AND precinctinfo IS NOT NULL GROUP BY ALL
), overall AS (
    SELECT oie_id, coie_id, sum(observed) / sum(sum(observed)) OVER (PARTITION BY oie_id) AS share
    FROM cell GROUP BY oie_id, coie_id
), precinct AS (
    SELECT oie_id, precinctinfo, sum(observed)::BIGINT AS n_marks FROM cell GROUP BY ALL
), scored AS (
    SELECT oie_id, precinctinfo, n_marks,
           sum((coalesce(observed, 0) - n_marks * share) ** 2 / (n_marks * share))
               / (count(*) - 1) AS score
    FROM precinct JOIN overall USING (oie_id) LEFT JOIN cell USING (oie_id, precinctinfo, coie_id)
    WHERE n_marks >= 30
    GROUP BY oie_id, precinctinfo, n_marks HAVING count(*) > 1
)
SELECT * REPLACE (if(score < 1e-9, 0, score) AS score) FROM scored
