-- uses: objects, grant_rows, plan_object_changes
WITH pointers AS (
    SELECT organization_id, kind, address, 'parent_id' AS attribute, parent_id AS value,
           CASE kind WHEN 'warehouse' THEN 'storage_profile' WHEN 'database' THEN 'warehouse'
               ELSE 'role' END AS points_at
    FROM objects WHERE side = 'desired' AND kind IN ('warehouse', 'database', 'service_account', 'iam_role_mapping')
    UNION ALL
    SELECT organization_id, scope || '_grants', address, unnest(['warehouse_id', 'role_id', 'database_id']),
           unnest([warehouse_id, role_id, database_id]), unnest(['warehouse', 'role', 'database'])
    FROM grant_rows WHERE side = 'desired'
), existing AS (
    SELECT organization_id, 'storage_profile' AS points_at, storage_profile_id AS value FROM storage_profiles
    UNION ALL SELECT organization_id, 'warehouse', warehouse_id FROM warehouses
    UNION ALL SELECT organization_id, 'database', database_id FROM catalog_databases
    UNION ALL SELECT organization_id, 'role', role_id FROM catalog_roles
), doomed AS (
    SELECT organization_id, kind AS points_at, object_id AS value
    FROM plan_object_changes WHERE action IN ('delete', 'replace')
)
SELECT * EXCLUDE (points_at), 'not_found' AS code
FROM pointers ANTI JOIN existing USING (organization_id, points_at, value) WHERE value IS NOT NULL
UNION ALL
SELECT * EXCLUDE (points_at), 'destroyed'
FROM pointers SEMI JOIN (FROM existing INTERSECT FROM doomed) USING (organization_id, points_at, value)
