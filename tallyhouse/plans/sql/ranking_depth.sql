-- uses: ballot_paper
WITH depth AS (
    SELECT oie_id, list_unique(ids)::INTEGER AS n_ranked, count(*) AS n_papers
    FROM ballot_paper GROUP BY ALL
)
SELECT d.oie_id, d.n_ranked, d.n_papers,
       100::DOUBLE * sum(e.n_papers) FILTER (e.n_ranked >= d.n_ranked) / sum(e.n_papers)
           AS pct_at_least
FROM depth d JOIN depth e USING (oie_id)
GROUP BY ALL
