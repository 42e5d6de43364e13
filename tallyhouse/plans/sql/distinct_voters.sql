-- uses: election_ballot
-- The exact numbers that `approx_distinct_voters` estimates.
SELECT election_id, count(DISTINCT voter_id) AS voters
FROM election_ballot GROUP BY ROLLUP (election_id)
