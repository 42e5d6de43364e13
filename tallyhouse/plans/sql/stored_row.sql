SELECT r.*, r.candidate_oie_id AS coie_id, k.oie_id, k.candidate_id,
       CASE WHEN regexp_full_match(voting_round, '0|[1-9][0-9]{0,8}')
            THEN try_cast(voting_round AS INTEGER) END AS round_no,
       r.id = max(r.id) OVER (PARTITION BY r.candidate_oie_id, voting_round) AS is_current
FROM tabulationresult r LEFT JOIN candidate_oie k ON k.id = r.candidate_oie_id
