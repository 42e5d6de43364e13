-- uses: export_cast_vote_records
SELECT oie_id, precinctinfo, count(*) AS n_papers,
       CASE WHEN count(DISTINCT rank1) = 1 AND count(try_cast(rank1 AS BIGINT)) = n_papers
                THEN 'unanimous'
            WHEN n_papers < 10 THEN 'too_few' END AS reason
FROM export_cast_vote_records WHERE precinctinfo IS NOT NULL
GROUP BY oie_id, precinctinfo HAVING reason IS NOT NULL
