-- uses: night_ballot
SELECT * FROM ballot_pref
UNION ALL
SELECT NULL, id, mark.preference_num, mark.candidate_oie_id
FROM (SELECT id, unnest(marks) AS mark FROM night_ballot WHERE status = 'accepted')
