-- uses: stored_row
WITH shown AS (FROM stored_row WHERE is_current AND round_no IS NOT NULL AND oie_id IS NOT NULL)
SELECT s.oie_id, s.coie_id, candidate_name, s.round_no, s.votesreceived AS votes,
       (trunc(s.pctvotesforoffice * 1000) * 0.001)::DECIMAL(8,3) AS pct,
       s.votesreceived - before.votesreceived AS gain,
       CASE WHEN s.votesreceived IS NOT NULL THEN
           (SELECT 1 + count(*) FROM shown r WHERE r.oie_id = s.oie_id AND r.round_no = s.round_no
                                               AND r.votesreceived > s.votesreceived)::INTEGER
       END AS place,
       s.round_no = max(s.round_no) OVER (PARTITION BY s.oie_id) AS is_last_round
FROM shown s
LEFT JOIN shown before ON before.coie_id = s.coie_id AND before.round_no = s.round_no - 1
LEFT JOIN candidate person ON person.id = s.candidate_id
