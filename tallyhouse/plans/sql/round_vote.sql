-- uses: race_round
-- Whom each ranking votes for in each round, and in the round after it.
SELECT oie_id, ballot_id, in_total, round_no, is_final,
       list_filter(ids, lambda id: list_contains(present, id))[1] AS coie_id,
       list_filter(ids, lambda id: list_contains(staying, id))[1] AS next_coie_id,
       ids, ranks
FROM single_ranking
JOIN (SELECT oie_id, round_no, is_final, list(coie_id) AS present,
             list(coie_id) FILTER (stays) AS staying
      FROM race_round GROUP BY ALL) USING (oie_id)
