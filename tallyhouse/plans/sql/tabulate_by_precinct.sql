-- uses: precinct_ranking as race_ranking, race_leader
SELECT oie_id, race AS precinctinfo, round_no AS final_round, coie_id AS leader_coie_id, votes,
       total, status
FROM race_leader WHERE place = 1
