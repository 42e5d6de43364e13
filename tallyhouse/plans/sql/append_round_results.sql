-- uses: effective_tally, closed_contest, stored_row
SELECT (SELECT coalesce(max(id), 0) FROM stored_row) + row_number() OVER (ORDER BY coie_id) AS id,
       coie_id AS candidate_oie_id, coalesce(latest + 1, 0)::VARCHAR AS voting_round,
       numvotes AS votesreceived,
       try_cast((20000000::HUGEINT * numvotes + office_total_votes) // (2 * office_total_votes)
                * 0.00001 AS DECIMAL(8,5)) AS pctvotesforoffice
FROM effective_tally
SEMI JOIN closed_contest USING (oie_id)
LEFT JOIN (SELECT oie_id, max(round_no) AS latest FROM stored_row GROUP BY oie_id) USING (oie_id)
