SELECT id, earlyvotingbegin, earlyvotingend, poll_date,
       if(due, true, e.ballotingclosed) AS ballotingclosed,
       due AND e.ballotingclosed IS NOT TRUE AS changed
FROM (SELECT *, coalesce(poll_date < '2025-10-31', false) AS due FROM election) e
