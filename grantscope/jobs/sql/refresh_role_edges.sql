-- uses: objects
SELECT o.organization_id, address, name AS parent_role_name, child_name AS child_role_name,
       CASE WHEN role_id IS NULL THEN 'parent_missing' ELSE 'edge_missing' END AS code
FROM objects o LEFT JOIN catalog_roles r ON r.organization_id = o.organization_id AND role_name = name
WHERE side = 'recorded' AND kind = 'role_edge' AND list_contains(children, child_name) IS NOT TRUE
