-- uses: effective_access, member_entries
SELECT organization_id, member_id, count(*) FILTER (what = 'permission') AS sole_permissions,
       count(*) FILTER (what = 'role') AS sole_admin_roles
FROM (
    SELECT organization_id, min(principal_id) AS member_id, 'permission' AS what FROM effective_access
    GROUP BY organization_id, warehouse_id, database_id,
    privilege HAVING count(*) = 1 AND min(principal_kind) = 'member'
    UNION ALL
    SELECT organization_id, min(member_id), 'role' FROM member_entries WHERE with_admin
    GROUP BY organization_id, role_id HAVING count(DISTINCT member_id) = 1
)
GROUP BY ALL
