-- uses: warehouse_answers
SELECT * EXCLUDE (kind) FROM warehouse_answers WHERE kind = 'warehouse'
