-- uses: foreign_key
SELECT table_name, row_id, column_name, parent_id AS missing_id
FROM foreign_key k
ANTI JOIN (SELECT table_name AS kind, row_id AS id FROM table_cell WHERE column_name = 'id'
           UNION ALL SELECT jurisdiction_type, id FROM jurisdiction) p
  ON p.kind = coalesce(k.parent_kind, k.parent) AND p.id = k.parent_id
