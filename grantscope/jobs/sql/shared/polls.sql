-- The good and gone responses, numbered per object.
-- uses: responses
SELECT *, row_number() OVER (PARTITION BY organization_id, kind, target ORDER BY fetched_at, seq) AS poll,
       count(*) OVER (PARTITION BY organization_id, kind, target) AS last_poll,
       CASE WHEN doc IS NULL THEN 0 WHEN json_type(doc) = 'ARRAY' THEN json_array_length(doc)
           ELSE 1 END::BIGINT AS entries
FROM responses WHERE verdict IN ('good', 'gone')
