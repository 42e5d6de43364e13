-- uses: positive_rank_mark as counted_mark, race_round
SELECT oie_id, coie_id, round_no, votes, total FROM race_round
