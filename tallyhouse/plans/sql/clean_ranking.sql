-- uses: ballot_paper, closed_contest
SELECT oie_id, '' AS race, ids, true AS in_total
FROM ballot_paper SEMI JOIN closed_contest USING (oie_id) WHERE clean
