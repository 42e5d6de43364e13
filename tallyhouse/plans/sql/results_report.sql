-- uses: stored_row
WITH shown AS (
    SELECT coie_id, map(list(round_no), list(votesreceived)) AS v,
           map(list(round_no), list((trunc(pctvotesforoffice * 1000) * 0.001)::DECIMAL(8,3))) AS p
    FROM stored_row WHERE is_current AND round_no < 10 GROUP BY coie_id
), place AS (
    SELECT DISTINCT o.id AS office_id, jurisdiction_name AS locality
    FROM office o JOIN jurisdiction j
      ON j.id = CASE jurisdiction_type WHEN 'county' THEN county_id WHEN 'city' THEN city_id
                                       WHEN 'state' THEN state_id END
)
SELECT c.election_id, office_name, c.office_id, locality, candidate_name, k.candidate_id,
       v[0] AS initialroundvotes, p[0] AS initialroundpct, v[1] AS round1votes, p[1] AS round1pct,
       v[2] AS round2votes, p[2] AS round2pct, v[3] AS round3votes, p[3] AS round3pct,
       v[4] AS round4votes, p[4] AS round4pct, v[5] AS round5votes, p[5] AS round5pct,
       v[6] AS round6votes, p[6] AS round6pct, v[7] AS round7votes, p[7] AS round7pct,
       v[8] AS round8votes, p[8] AS round8pct, v[9] AS round9votes, p[9] AS round9pct,
       k.id AS coie_id,
       row_number() OVER (ORDER BY c.election_id NULLS LAST, c.office_id, locality NULLS LAST,
                                   k.candidate_id, k.id) AS row_no
FROM candidate_oie k
JOIN office_in_election c ON c.id = k.oie_id
JOIN office o ON o.id = c.office_id
JOIN candidate person ON person.id = k.candidate_id
LEFT JOIN place ON place.office_id = o.id
LEFT JOIN shown ON shown.coie_id = k.id
