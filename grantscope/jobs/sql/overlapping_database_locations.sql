WITH paths AS (SELECT organization_id, database_id, rtrim(location, '/') AS path FROM catalog_databases
WHERE path != '')
SELECT a.database_id AS outer_database_id, b.database_id AS inner_database_id, 'same' AS relation,
       a.organization_id = b.organization_id AS same_organization
FROM paths a JOIN paths b ON a.path = b.path AND a.database_id < b.database_id
UNION ALL
-- The digit 0 is the character after the slash.
SELECT a.database_id, b.database_id, 'nested', a.organization_id = b.organization_id
FROM paths a JOIN paths b ON b.path >= a.path || '/' AND b.path < a.path || '0'
