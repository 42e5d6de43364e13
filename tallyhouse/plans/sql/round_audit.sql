-- uses: race_round
SELECT oie_id, round_no, max(share) AS largest_pct, count(*) AS n_continuing,
       if(round_no = 0, n_candidacies - count(*), 0) AS n_zero_vote,
       count(*) FILTER (NOT stays AND NOT is_final) AS n_eliminated
FROM race_round
JOIN (SELECT oie_id, count(*) AS n_candidacies FROM candidate_oie GROUP BY oie_id) USING (oie_id)
GROUP BY oie_id, round_no, n_candidacies
