SELECT 'office' AS table_name, id AS row_id, 'one_jurisdiction' AS rule_name
FROM office WHERE list_count([county_id, city_id, state_id]) <> 1
UNION ALL
SELECT 'candidate_oie', id, 'candidate_type'
FROM candidate_oie WHERE candidate_type NOT IN ('printed', 'write-in')
