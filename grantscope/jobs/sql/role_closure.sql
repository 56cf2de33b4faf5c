-- uses: links
WITH RECURSIVE walk(organization_id, role_name, source_role_name, depth)
USING KEY (organization_id, role_name, source_role_name) AS (
    SELECT organization_id, role_name, role_name, 0 FROM catalog_roles
    UNION ALL
    FROM (
        SELECT DISTINCT w.organization_id, role_name, parent AS source_role_name, depth + 1
        FROM walk w JOIN links l ON l.organization_id = w.organization_id AND child = w.source_role_name
    ) ANTI JOIN recurring.walk USING (organization_id, role_name, source_role_name)
)
SELECT * FROM walk
