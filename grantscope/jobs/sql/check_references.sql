-- uses: credentials, member_entries, observed_edges
SELECT DISTINCT organization_id, source_table, object_id, attribute, 'dangling' AS code, value
FROM (
    SELECT organization_id, 'warehouses' AS source_table, warehouse_id AS object_id, 'storage_profile_id' AS attribute,
           storage_profile_id AS value
    FROM warehouses ANTI JOIN storage_profiles USING (organization_id, storage_profile_id)
    UNION ALL
    SELECT organization_id, 'catalog_databases', database_id, 'warehouse_id', warehouse_id
    FROM catalog_databases ANTI JOIN warehouses USING (organization_id, warehouse_id)
    UNION ALL
    SELECT organization_id, 'role_grants', role_id, 'role_id', role_id
    FROM role_grants ANTI JOIN catalog_roles USING (organization_id, role_id)
    UNION ALL
    SELECT organization_id, 'role_grants', role_id, 'warehouse_id', warehouse_id
    FROM role_grants ANTI JOIN warehouses USING (organization_id, warehouse_id)
    UNION ALL
    SELECT organization_id, 'role_grants', role_id, 'database_id', database_id
    FROM role_grants ANTI JOIN catalog_databases USING (organization_id, warehouse_id, database_id)
    UNION ALL
    SELECT organization_id, 'role_credentials', credential_id, 'role_id', role_id
    FROM credentials ANTI JOIN catalog_roles USING (organization_id, role_id)
    UNION ALL
    SELECT organization_id, 'catalog_roles', role_id, 'children', role_name
    FROM (SELECT organization_id, role_id, unnest(children) AS role_name FROM catalog_roles)
    ANTI JOIN catalog_roles USING (organization_id, role_name)
    UNION ALL
    SELECT organization_id, 'catalog_roles', role_id, 'role_members', member_id
    FROM member_entries ANTI JOIN org_members USING (organization_id, member_id)
)
WHERE value IS NOT NULL
UNION ALL
SELECT organization_id, 'storage_profiles', storage_profile_id, 'external_id', 'wrong_external_id', external_id
FROM storage_profiles WHERE external_id IS DISTINCT FROM organization_id
