-- uses: counted_mark
SELECT ballot_id, oie_id,
       list(coie_id ORDER BY preference_num, coie_id) AS ids,
       min(preference_num) > 1 AS no_first_rank,
       count(DISTINCT preference_num) < count(*) AS repeated_rank,
       count(DISTINCT preference_num) <= max(preference_num) - min(preference_num) AS skipped_rank,
       count(DISTINCT coie_id) < count(*) AS repeated_candidacy,
       NOT (no_first_rank OR repeated_rank OR repeated_candidacy) AS clean
FROM counted_mark
WHERE ballot_id IS NOT NULL
GROUP BY ballot_id, oie_id
