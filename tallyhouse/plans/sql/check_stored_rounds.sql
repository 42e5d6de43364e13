-- uses: stored_row
SELECT r.id AS row_id, r.coie_id,
       CASE WHEN r.round_no IS NULL THEN 'bad_label'
            WHEN NOT r.is_current THEN 'superseded'
            WHEN coalesce(r.votesreceived, 0) < 1 THEN 'no_votes'
            WHEN r.round_no > 0 AND before.id IS NULL THEN 'gap'
            WHEN before.votesreceived > r.votesreceived THEN 'votes_fell' END AS problem
FROM stored_row r
LEFT JOIN stored_row before
  ON before.coie_id = r.coie_id AND before.round_no = r.round_no - 1 AND before.is_current
WHERE r.coie_id IS NOT NULL AND problem IS NOT NULL
