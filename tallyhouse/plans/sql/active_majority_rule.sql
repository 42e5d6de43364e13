SELECT true AS of_active_votes
