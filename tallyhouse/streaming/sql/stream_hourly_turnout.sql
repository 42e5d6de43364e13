SELECT election_id, date_trunc('hour', cast_timestamp) AS hour_start, count(*) AS n_ballots,
       count(*) FILTER (marks IS NULL OR len(marks) = 0) AS n_blank,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(cast_timestamp) > 86400000000) AS n_delayed
FROM (SELECT DISTINCT * FROM incoming_ballot)
GROUP BY ALL
