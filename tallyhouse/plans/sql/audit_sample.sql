-- uses: ballot_paper, closed_contest
SELECT oie_id, row_number() OVER (PARTITION BY oie_id ORDER BY ticket)::INTEGER AS draw_no,
       ballot_id, precinctinfo, ticket
FROM (SELECT *, sha256(concat_ws(':', 42, oie_id, ballot_id)) AS ticket
      FROM ballot_paper SEMI JOIN closed_contest USING (oie_id) JOIN ballot ON ballot.id = ballot_id)
QUALIFY draw_no <= 50
