-- uses: screen_incoming_ballots
FROM screen_incoming_ballots
