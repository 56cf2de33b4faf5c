-- uses: member_entries, observed_edges, observed_grants, objects
SELECT *, member_count + edge_count + grant_count > 0 AND NOT force_destroy AS blocked
FROM (
    SELECT organization_id, role_id, role_name,
           (SELECT count(DISTINCT member_id) FROM member_entries WHERE role_id = r.role_id) AS member_count,
           (SELECT count(*) FROM observed_edges
            WHERE organization_id = r.organization_id AND r.role_name IN (parent_role_name,
            child_role_name)) AS edge_count,
           (SELECT count(*) FROM observed_grants WHERE organization_id = r.organization_id
               AND role_id = r.role_id) AS grant_count,
           EXISTS (FROM objects o WHERE organization_id = r.organization_id AND side = 'recorded' AND kind = 'role'
                   AND name = r.role_name AND o.force_destroy) AS force_destroy
    FROM catalog_roles r
)
