-- uses: observed_grants
SELECT organization_id, role_id, min(role_id) OVER copies AS group_role_id, count(*) OVER copies AS group_size,
       len(grants) AS grant_count
FROM (
    SELECT organization_id, role_id, list_sort(list((warehouse_id, database_id, privilege, with_grant))) AS grants
    FROM observed_grants SEMI JOIN catalog_roles USING (organization_id, role_id) GROUP BY ALL
)
WINDOW copies AS (PARTITION BY organization_id, grants)
QUALIFY group_size > 1
