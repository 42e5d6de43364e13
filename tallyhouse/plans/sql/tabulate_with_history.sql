-- uses: race_round, stored_row
WITH counted AS (
    SELECT eliminated_tf, id IN (SELECT coie_id FROM race_round) AS has_votes,
           id IN (SELECT coie_id FROM race_round WHERE is_final) AS lasts
    FROM candidate_oie SEMI JOIN closed_contest USING (oie_id)
)
SELECT 1::BIGINT AS count_no,
       (SELECT count(*) FROM stored_row SEMI JOIN closed_contest USING (oie_id)) AS rows_removed,
       (SELECT count(*) FROM race_round) AS rows_stored,
       (SELECT count(*) FROM stored_row ANTI JOIN closed_contest USING (oie_id)) AS rows_kept,
       count(*) FILTER (NOT has_votes) AS n_zero_vote,
       count(*) FILTER (has_votes AND NOT lasts) AS n_eliminated,
       count(*) FILTER (lasts) AS n_continuing,
       count(*) FILTER (lasts AND eliminated_tf) AS n_reinstated
FROM counted
