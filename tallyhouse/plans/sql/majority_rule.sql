SELECT false AS of_active_votes
