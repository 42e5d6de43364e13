-- uses: results_report, effective_tally
SELECT r.election_id, coie_id, office_name, locality, candidate_name, initialroundvotes, numvotes,
       numvotes - initialroundvotes AS vote_change
FROM results_report r JOIN effective_tally USING (coie_id)
