-- uses: first_choice
WITH standing AS (
    SELECT d.oie_id, d.cast_day, m.coie_id, count(*) AS marks
    FROM (SELECT DISTINCT oie_id, cast_day FROM first_choice) d
    JOIN first_choice m ON m.oie_id = d.oie_id AND m.cast_day <= d.cast_day
    GROUP BY ALL
), leader AS (
    SELECT oie_id, cast_day, first(coie_id ORDER BY marks DESC, coie_id) AS leader_coie_id,
           max(marks) AS leader_marks, sum(marks)::BIGINT AS running_marks
    FROM standing GROUP BY ALL
)
SELECT *, coalesce(leader_coie_id <> lag(leader_coie_id) OVER days, false) AS lead_changed
FROM leader WINDOW days AS (PARTITION BY oie_id ORDER BY cast_day)
