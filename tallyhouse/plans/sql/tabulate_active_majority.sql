-- uses: active_majority_rule as majority_rule, race_round
SELECT *, 2 * votes > active_votes AS elected
FROM (SELECT oie_id, coie_id, round_no, votes,
             sum(votes) OVER (PARTITION BY oie_id, round_no)::BIGINT AS active_votes
      FROM race_round)
