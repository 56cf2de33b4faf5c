-- uses: current_documents
SELECT organization_id, target AS page, pos, element ->> '$.id' AS warehouse_id, element ->> '$.name' AS warehouse_name,
       element ->> '$.region' AS region, element ->> '$.storage_profile_id' AS storage_profile_id
FROM (
    SELECT *, unnest(doc -> '$[*]') AS element, unnest(range(entries)) AS pos
    FROM current_documents WHERE kind = 'warehouses'
)
