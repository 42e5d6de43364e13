-- uses: single_ranking
SELECT ballot_id, oie_id, array_to_string(ids, '>') AS ranking, in_total, count(*) AS weight
FROM single_ranking GROUP BY ALL
