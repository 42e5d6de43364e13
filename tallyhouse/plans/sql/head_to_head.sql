-- uses: counted_mark
WITH best AS (
    SELECT ballot_id, oie_id, coie_id, min(preference_num) AS rank
    FROM counted_mark WHERE ballot_id IS NOT NULL GROUP BY ALL
), duel AS (
    SELECT a.oie_id, a.id AS coie_id, b.id AS rival_coie_id,
           count(*) FILTER (x.rank < coalesce(y.rank, 12)) AS n_for
    FROM candidate_oie a
    JOIN candidate_oie b ON b.oie_id = a.oie_id AND b.id <> a.id
    LEFT JOIN best x ON x.coie_id = a.id
    LEFT JOIN best y ON y.coie_id = b.id AND y.ballot_id = x.ballot_id
    WHERE a.oie_id IN (SELECT oie_id FROM best)
    GROUP BY ALL
)
SELECT d.*, r.n_for AS n_against
FROM duel d JOIN duel r ON r.coie_id = d.rival_coie_id AND r.rival_coie_id = d.coie_id
