-- uses: accepted_mark
SELECT b.id AS ballot_id, voter_id, precinctinfo, cast_timestamp, m.id AS mark_id, preference_num,
       candidate_oie_id
FROM accepted_ballot b LEFT JOIN accepted_mark m ON m.ballot_id = b.id
