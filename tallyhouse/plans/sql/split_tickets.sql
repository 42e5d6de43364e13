-- uses: contest_mark
WITH backing AS (
    SELECT ballot_id, election_id, m.oie_id, min(party_id) AS party
    FROM contest_mark m JOIN candidate_oie k ON k.id = m.coie_id
    WHERE preference_num = 1
    GROUP BY ALL HAVING count(DISTINCT coie_id) = 1
)
SELECT election_id, a.party AS party_a, b.party AS party_b, count(DISTINCT ballot_id) AS n_ballots
FROM backing a JOIN backing b USING (ballot_id, election_id)
WHERE a.oie_id <> b.oie_id AND a.party <= b.party
GROUP BY ALL
