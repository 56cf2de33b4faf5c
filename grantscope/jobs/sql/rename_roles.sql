-- uses: objects, observed_edges
WITH renames AS (
    SELECT DISTINCT r.organization_id, role_id, d.name AS new_name
    FROM objects o JOIN objects d USING (organization_id, address, kind)
    JOIN catalog_roles r ON r.organization_id = o.organization_id AND role_id = o.object_id
    WHERE kind = 'role' AND o.side = 'recorded' AND d.side = 'desired' AND d.name != role_name
), accepted AS (
    FROM (
        FROM renames
        QUALIFY count(*) OVER (PARTITION BY role_id) = 1 AND count(*) OVER (PARTITION BY organization_id, new_name) = 1
    ) n ANTI JOIN catalog_roles r ON r.organization_id = n.organization_id AND role_name = new_name
), names AS (
    SELECT organization_id, role_id, role_name AS old_role_name, coalesce(new_name, role_name) AS role_name
    FROM catalog_roles LEFT JOIN accepted USING (organization_id, role_id)
)
SELECT DISTINCT p.*, coalesce(c.role_name, e.child_role_name) AS child_role_name
FROM names p
LEFT JOIN observed_edges e ON e.organization_id = p.organization_id AND e.parent_role_name = p.old_role_name
LEFT JOIN names c ON c.organization_id = p.organization_id AND c.old_role_name = e.child_role_name
