-- uses: single_ranking
SELECT *, rank() OVER (PARTITION BY oie_id ORDER BY weight DESC) AS popularity
FROM (SELECT oie_id, array_to_string(ids, '>') AS ranking, in_total, count(*) AS weight
      FROM single_ranking GROUP BY ALL)
