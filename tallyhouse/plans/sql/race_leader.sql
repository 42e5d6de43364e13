-- uses: race_round
SELECT *, CASE WHEN 2 * votes < total THEN 'stalemate'
               WHEN count(*) OVER (PARTITION BY oie_id, race) > 1 THEN 'tied'
               ELSE 'decided' END AS status
FROM (SELECT * FROM race_round WHERE is_final
      QUALIFY votes = max(votes) OVER (PARTITION BY oie_id, race))
