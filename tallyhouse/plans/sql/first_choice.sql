SELECT k.oie_id, k.id AS coie_id, k.party_id, b.precinctinfo, b.cast_timestamp::DATE AS cast_day
FROM ballot_pref m
JOIN candidate_oie k ON k.id = m.candidate_oie_id
JOIN ballot b ON b.id = m.ballot_id
WHERE m.preference_num = 1
