SELECT e.id AS election_id
FROM election e LEFT JOIN incoming_ballot b ON b.election_id = e.id
WHERE NOT e.ballotingclosed
GROUP BY e.id ORDER BY count(DISTINCT b.id) DESC, e.id LIMIT 1
