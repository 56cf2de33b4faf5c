-- uses: objects, credentials, observed_edges
WITH existing AS (
    SELECT organization_id, 'storage_profile' AS kind, [storage_profile_id] AS handle FROM storage_profiles
    UNION ALL SELECT organization_id, 'warehouse', [warehouse_id] FROM warehouses
    UNION ALL SELECT organization_id, 'database', [database_id] FROM catalog_databases
    UNION ALL SELECT organization_id, 'role', [role_name] FROM catalog_roles
    UNION ALL SELECT organization_id, kind, [credential_id] FROM credentials
    UNION ALL SELECT organization_id, 'role_edge', [parent_role_name, child_role_name] FROM observed_edges
), recorded AS (
    SELECT DISTINCT organization_id, kind, true AS known,
           CASE kind WHEN 'role' THEN [name] WHEN 'role_edge' THEN [name, child_name] ELSE [object_id] END AS handle
    FROM objects WHERE side = 'recorded'
)
SELECT organization_id, kind, count(*) AS observed, count(known) AS managed, count(known) / count(*) AS share
FROM existing LEFT JOIN recorded USING (organization_id, kind, handle) GROUP BY ALL
