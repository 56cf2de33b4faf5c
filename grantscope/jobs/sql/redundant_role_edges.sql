-- A breadth-first search for every edge, over all other edges.
-- uses: links
WITH RECURSIVE walk(organization_id, parent_role_name, child_role_name, reached, detour)
USING KEY (organization_id, parent_role_name, child_role_name, reached) AS (
    SELECT organization_id, parent, child, parent, 0 FROM links
    UNION ALL
    FROM (
        SELECT DISTINCT w.organization_id, parent_role_name, child_role_name, child AS reached, detour + 1
        FROM walk w JOIN links l ON l.organization_id = w.organization_id AND parent = w.reached
        WHERE parent != parent_role_name OR child != child_role_name
    ) ANTI JOIN recurring.walk USING (organization_id, parent_role_name, child_role_name, reached)
)
SELECT * EXCLUDE (reached) FROM walk WHERE reached = child_role_name
