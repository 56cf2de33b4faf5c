SELECT organization_id, table_name, count(*) AS row_count, sum(list_sum(nulls::INT[]))::BIGINT AS null_values
FROM (
    SELECT organization_id, 'storage_profiles' AS table_name,
           [account_id IS NULL, region IS NULL, bucket IS NULL, role_arn IS NULL, external_id IS NULL] AS nulls
    FROM storage_profiles
    UNION ALL
    SELECT organization_id, 'warehouses', [warehouse_name IS NULL, storage_profile_id IS NULL, region IS NULL]
    FROM warehouses
    UNION ALL
    SELECT organization_id, 'catalog_databases', [location IS NULL] FROM catalog_databases
    UNION ALL
    SELECT organization_id, 'org_members', [email IS NULL] FROM org_members
    UNION ALL
    SELECT organization_id, 'catalog_roles', [children IS NULL, role_members IS NULL] FROM catalog_roles
    UNION ALL
    SELECT organization_id, 'role_credentials', [name IS NULL, role_id IS NULL, aws_role_arn IS NULL]
    FROM role_credentials
    UNION ALL
    SELECT organization_id, 'role_grants', [database_id IS NULL, with_grant IS NULL] FROM role_grants
)
GROUP BY ALL
