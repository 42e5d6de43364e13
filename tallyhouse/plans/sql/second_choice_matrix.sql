-- uses: ballot_paper
SELECT *, 100::DOUBLE * n_papers / sum(n_papers) OVER (PARTITION BY first_coie_id) AS pct
FROM (SELECT oie_id, ids[1] AS first_coie_id, ids[2] AS second_coie_id, count(*) AS n_papers
      FROM ballot_paper WHERE clean GROUP BY ALL)
