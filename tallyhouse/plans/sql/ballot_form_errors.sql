-- uses: ballot_paper, single_ranking
SELECT oie_id, precinctinfo, count(*) AS n_papers,
       count(*) FILTER (p.no_first_rank) AS no_first_rank,
       count(*) FILTER (p.repeated_rank) AS repeated_rank,
       count(*) FILTER (p.skipped_rank) AS skipped_rank,
       count(*) FILTER (p.repeated_candidacy) AS repeated_candidacy,
       count(*) FILTER (n_rankings > 1) AS counted_repeatedly
FROM ballot_paper p
JOIN (SELECT ballot_id, oie_id, count(*) AS n_rankings FROM single_ranking GROUP BY ALL)
     USING (ballot_id, oie_id)
LEFT JOIN ballot ON ballot.id = ballot_id
GROUP BY oie_id, precinctinfo
