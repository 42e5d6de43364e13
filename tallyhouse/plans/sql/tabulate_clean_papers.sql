-- uses: clean_ranking as race_ranking, race_round
SELECT oie_id, coie_id, round_no, votes, total FROM race_round
