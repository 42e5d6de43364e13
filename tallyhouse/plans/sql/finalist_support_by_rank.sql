-- uses: round_vote
SELECT *, 100::DOUBLE * votes / sum(votes) OVER (PARTITION BY coie_id) AS pct
FROM (SELECT oie_id, coie_id, ranks[list_position(ids, coie_id)] AS preference_num, count(*) AS votes
      FROM round_vote WHERE is_final AND coie_id IS NOT NULL GROUP BY ALL)
