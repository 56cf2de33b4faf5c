-- uses: plan_object_changes, reconcile_database_grants, reconcile_warehouse_grants
-- uses: reconcile_memberships, reconcile_role_edges
SELECT *, count(*) AS changes FROM (
    SELECT organization_id, kind, action FROM plan_object_changes WHERE action != 'same'
    UNION ALL SELECT organization_id, 'database_grants', action FROM reconcile_database_grants
    UNION ALL SELECT organization_id, 'warehouse_grants', action FROM reconcile_warehouse_grants
    UNION ALL SELECT organization_id, 'membership', action FROM reconcile_memberships
    UNION ALL SELECT organization_id, 'role_edge', action FROM reconcile_role_edges
)
GROUP BY ALL
