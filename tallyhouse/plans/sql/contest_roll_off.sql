-- uses: election_ballot, state_wide_contest, ballot_paper
SELECT oie_id, precinctinfo, count(*) AS n_ballots, count(ids) AS n_marked,
       100::DOUBLE * (n_ballots - n_marked) / n_ballots AS roll_off_pct
FROM election_ballot
JOIN state_wide_contest USING (election_id)
LEFT JOIN ballot_paper USING (ballot_id, oie_id)
GROUP BY oie_id, precinctinfo
