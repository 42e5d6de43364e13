-- uses: table_cell
SELECT table_name, row_id, column_name, if(text IS NULL, 'required', 'too_long') AS rule_name
FROM table_cell
WHERE text IS NULL AND (
        column_name IN ('ballotingclosed', 'candidate_name', 'party_name', 'party_ballot_label',
                        'eliminated_tf', 'filed_date')
        OR table_name = 'office_in_election' AND column_name = 'election_id')
   OR length(text) > CASE
        WHEN column_name IN ('candidate_name', 'candidate_email', 'contact_email') THEN 200
        WHEN column_name IN ('party_ballot_label', 'candidate_type', 'voting_round') THEN 20
        WHEN column_name IN ('jurisdiction_name', 'jurisdiction_description', 'contact_title',
                             'contact_name', 'contact_phone', 'office_name', 'candidate_phone',
                             'party_name') THEN 80 END
