SELECT oie_id, k.id AS coie_id, preference_num, count(*) AS n_marks,
       100::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY k.id) AS pct,
       coalesce(preference_num BETWEEN 1 AND 11, false) AS in_range
FROM ballot_pref JOIN candidate_oie k ON k.id = candidate_oie_id
GROUP BY oie_id, k.id, preference_num
