-- uses: round_vote
SELECT oie_id, round_no, total, active, total - active AS exhausted,
       coalesce(lag(active) OVER (PARTITION BY oie_id ORDER BY round_no) - active, 0)
           AS newly_exhausted,
       outside_votes
FROM (SELECT oie_id, round_no, count(*) FILTER (in_total) AS total,
             count(coie_id) FILTER (in_total) AS active,
             count(coie_id) FILTER (NOT in_total) AS outside_votes
      FROM round_vote GROUP BY ALL)
