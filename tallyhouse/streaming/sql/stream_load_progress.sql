SELECT load_id, max(num_votes) AS declared, count(DISTINCT id) AS received, count(*) AS deliveries,
       max(sent_at) AS last_sent_at,
       if(declared > 0, ['short', 'complete', 'over'][2 + sign(received - declared)], 'undeclared')
           AS status
FROM incoming_ballot WHERE load_id IS NOT NULL
GROUP BY load_id
