-- uses: accepted_ballot
SELECT (SELECT coalesce(max(id), 0) FROM ballot_pref)
           + row_number() OVER (ORDER BY ballot_id, position) AS id,
       ballot_id, mark.preference_num, mark.candidate_oie_id
FROM (SELECT id AS ballot_id, unnest(marks) AS mark, generate_subscripts(marks, 1) AS position
      FROM accepted_ballot)
