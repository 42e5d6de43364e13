-- uses: effective_choices
SELECT c.election_id, v.coie_id, k.oie_id, k.candidate_id, v.numvotes,
       100::DOUBLE * v.numvotes / t.total AS pcteffectiveballots, t.total AS office_total_votes,
       row_number() OVER (ORDER BY c.election_id NULLS LAST, k.oie_id,
                                   k.candidate_id DESC NULLS FIRST, v.coie_id) AS row_no
FROM (SELECT coie_id, sum(weight)::BIGINT AS numvotes FROM effective_choices GROUP BY coie_id) v
JOIN candidate_oie k ON k.id = v.coie_id
JOIN office_in_election c ON c.id = k.oie_id
JOIN (SELECT oie_id, count(*) AS total FROM single_ranking WHERE in_total GROUP BY oie_id) t
  ON t.oie_id = k.oie_id
