-- uses: tabulate_elections, stored_row
SELECT oie_id, coie_id, voting_round, s.votesreceived AS stored_votes, f.votesreceived AS fresh_votes,
       CASE WHEN s.id IS NULL THEN 'only_fresh'
            WHEN fresh_votes IS NULL THEN 'only_stored'
            ELSE 'votes_differ' END AS difference
FROM (FROM stored_row SEMI JOIN tabulate_elections USING (oie_id) WHERE is_current) s
FULL JOIN (FROM tabulate_elections SEMI JOIN stored_row USING (oie_id)) f
     USING (oie_id, coie_id, voting_round)
WHERE (s.votesreceived = f.votesreceived) IS NOT TRUE
