-- uses: reconcile_role_edges
SELECT organization_id, parent_role_name AS role_name, action, phase, 1::BIGINT AS entries,
       to_json({roleName: child_role_name})::VARCHAR AS body
FROM reconcile_role_edges
