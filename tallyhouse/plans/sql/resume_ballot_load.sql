-- uses: accepted_ballot
SELECT load_id, commit_every, (place - 1) // commit_every + 1 AS batch_no, count(*) AS n_ballots,
       coalesce(sum(len(marks)), 0)::BIGINT AS n_marks,
       min(id) AS first_ballot_id, max(id) AS last_ballot_id
FROM (SELECT *, row_number() OVER (PARTITION BY load_id, commit_every ORDER BY id) AS place
      FROM accepted_ballot)
GROUP BY ALL
