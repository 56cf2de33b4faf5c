-- uses: effective_access, assigned, apply_grant_changes, apply_membership_changes, apply_role_edge_changes
WITH RECURSIVE holds AS (
    FROM (
        FROM assigned WHERE principal_kind = 'credential'
        UNION SELECT organization_id, 'member', member_id, role_name FROM apply_membership_changes
    )
    UNION
    SELECT h.organization_id, principal_kind, principal_id, r.role_name
    FROM holds h
    JOIN apply_role_edge_changes e ON e.organization_id = h.organization_id AND child_role_name = h.role_name
    JOIN catalog_roles r ON r.organization_id = h.organization_id AND r.role_name = parent_role_name
), next_access AS (
    SELECT organization_id, principal_kind, principal_id, warehouse_id, database_id, privilege,
           bool_or(with_grant) AS with_grant
    FROM holds JOIN catalog_roles USING (organization_id, role_name) JOIN apply_grant_changes
        USING (organization_id, role_id)
    GROUP BY ALL
)
SELECT organization_id, principal_kind, principal_id, warehouse_id, database_id, privilege,
       CASE WHEN count(*) = 1 THEN min(change) ELSE 'grant_option_' || min(change) FILTER (with_grant) END AS impact
FROM (
    SELECT *, 'lost' AS change FROM (FROM effective_access EXCEPT FROM next_access)
    UNION ALL
    SELECT *, 'gained' FROM (FROM next_access EXCEPT FROM effective_access)
)
GROUP BY ALL
