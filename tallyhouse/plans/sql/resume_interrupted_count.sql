-- uses: race_round
SELECT c.oie_id, count(DISTINCT round_no)::INTEGER AS n_rounds, count(coie_id) AS n_rows,
       coalesce(sum(votes), 0)::BIGINT AS sum_votes,
       (SELECT count(*) FROM candidate_oie k WHERE k.oie_id = c.oie_id)
           - count(*) FILTER (is_final) AS n_eliminated
FROM closed_contest c LEFT JOIN race_round r ON r.oie_id = c.oie_id
GROUP BY c.oie_id
