-- uses: race_ranking, majority_rule
-- Every round is tallied afresh from all rankings. The last column says who is in the next one.
WITH RECURSIVE pile AS MATERIALIZED (
    SELECT oie_id, race, ids, count(*) AS n,
           sum(count_if(in_total)) OVER (PARTITION BY oie_id, race)::BIGINT AS total
    FROM race_ranking GROUP BY oie_id, race, ids
), played AS (
    SELECT DISTINCT oie_id, race, -1 AS round_no, unnest(ids) AS coie_id, 0::BIGINT AS votes,
           total, true AS stays
    FROM pile WHERE total > 0
    UNION ALL
    SELECT oie_id, race, round_no, coie_id, votes, total,
           above_last AND NOT won AND count_if(above_last) OVER (PARTITION BY oie_id, race) >= 2
    FROM (
        SELECT *, votes > min(votes) OVER contest AS above_last,
               if((SELECT of_active_votes FROM majority_rule),
                  2 * max(votes) OVER contest > sum(votes) OVER contest,
                  2 * max(votes) OVER contest >= total) AS won
        FROM (
            SELECT oie_id, race, round_no + 1 AS round_no, total, sum(n)::BIGINT AS votes,
                   list_filter(ids, lambda id: list_contains(continuing, id))[1] AS coie_id
            FROM pile
            JOIN (SELECT oie_id, race, round_no, list(coie_id) AS continuing
                  FROM played WHERE stays GROUP BY ALL) USING (oie_id, race)
            GROUP BY ALL
        )
        WHERE coie_id IS NOT NULL
        WINDOW contest AS (PARTITION BY oie_id, race)
    )
)
SELECT oie_id, race, round_no, coie_id, votes, total,
       round_no = max(round_no) OVER (PARTITION BY oie_id, race) AS is_final,
       row_number() OVER (PARTITION BY oie_id, race, round_no ORDER BY votes DESC, coie_id) AS place,
       try_cast((20000000::HUGEINT * votes + total) // (2 * total) * 0.00001 AS DECIMAL(8,5)) AS share,
       stays
FROM played WHERE round_no >= 0
