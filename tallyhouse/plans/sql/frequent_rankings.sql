-- uses: ranking_profile
SELECT oie_id, ranking, weight, sum(weight) OVER (PARTITION BY oie_id)::BIGINT AS total
FROM ranking_profile WHERE in_total
QUALIFY 50 * weight >= total
