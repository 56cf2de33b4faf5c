-- uses: objects, grant_rows, membership_rows
WITH desired AS (
    SELECT * FROM objects
    UNION ALL BY NAME SELECT *, scope || '_grants' AS kind FROM grant_rows
    UNION ALL BY NAME SELECT *, 'membership' AS kind FROM membership_rows
)
SELECT organization_id, kind, address, attribute, 'missing_required' AS code, NULL::VARCHAR AS value
FROM (
    SELECT *, unnest([
        CASE WHEN name IS NULL
              AND kind IN ('storage_profile', 'warehouse', 'database', 'service_account', 'role', 'role_edge')
                  THEN 'name' END,
        CASE WHEN parent_id IS NULL
              AND kind IN ('warehouse', 'database', 'service_account', 'iam_role_mapping') THEN 'parent_id' END,
        CASE WHEN region IS NULL AND kind = 'storage_profile' THEN 'region' END,
        CASE WHEN role_arn IS NULL AND kind IN ('storage_profile', 'iam_role_mapping') THEN 'role_arn' END,
        CASE WHEN child_name IS NULL AND kind = 'role_edge' THEN 'child_name' END,
        CASE WHEN warehouse_id IS NULL AND scope IS NOT NULL THEN 'warehouse_id' END,
        CASE WHEN role_id IS NULL AND scope IS NOT NULL THEN 'role_id' END,
        CASE WHEN database_id IS NULL AND scope = 'database' THEN 'database_id' END,
        CASE WHEN role_name IS NULL AND kind = 'membership' THEN 'role_name' END,
        CASE WHEN admin_members IS NULL AND kind = 'membership' THEN 'admin_members' END,
        CASE WHEN members IS NULL AND kind = 'membership' THEN 'members' END
    ]) AS attribute
    FROM desired WHERE side = 'desired'
)
WHERE attribute IS NOT NULL
