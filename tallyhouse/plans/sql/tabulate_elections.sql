-- uses: race_round
SELECT election_id, oie_id, coie_id, round_no::VARCHAR AS voting_round, votes AS votesreceived,
       share AS pctvotesforoffice
FROM race_round JOIN closed_contest USING (oie_id)
