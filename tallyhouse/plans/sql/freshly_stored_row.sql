-- uses: race_round
SELECT coie_id, round_no, votes AS votesreceived, share AS pctvotesforoffice, true AS is_current
FROM race_round
