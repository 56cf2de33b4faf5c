-- uses: objects
SELECT o.organization_id, address, parent_id AS warehouse_id, name AS database_name, database_id, o.location,
       database_id IS NOT NULL AS resolved
FROM objects o
LEFT JOIN catalog_databases d ON d.organization_id = o.organization_id AND d.warehouse_id = parent_id
    AND d.database_name = name
WHERE side = 'legacy' AND kind = 'database'
