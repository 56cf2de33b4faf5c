-- The edges whose child exists.
-- uses: observed_edges
SELECT e.organization_id, parent_role_name AS parent, child_role_name AS child
FROM observed_edges e JOIN catalog_roles r ON r.organization_id = e.organization_id AND r.role_name = child_role_name
