-- uses: effective_tally
SELECT oie_id, office_total_votes AS total, max(numvotes) AS largest_votes,
       max(pcteffectiveballots) AS largest_pct, lowest AS lowest_votes, count(*) AS n_continuing,
       count(*) FILTER (numvotes = lowest) AS n_lowest,
       CASE WHEN 2 * largest_votes >= total THEN 'majority'
            WHEN n_continuing - n_lowest >= 2 THEN 'eliminate'
            ELSE 'stalemate' END AS decision
FROM (SELECT *, min(numvotes) OVER (PARTITION BY oie_id) AS lowest FROM effective_tally)
GROUP BY oie_id, office_total_votes, lowest
