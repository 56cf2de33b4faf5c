-- uses: apply_role_edge_changes
WITH RECURSIVE walk(organization_id, parent_role_name, child_role_name, reached, cycle_length)
USING KEY (organization_id, parent_role_name, child_role_name, reached) AS (
    SELECT organization_id, parent_role_name, child_role_name, child_role_name,
           1 FROM apply_role_edge_changes WHERE added
    UNION ALL
    FROM (
        SELECT DISTINCT w.organization_id, w.parent_role_name, w.child_role_name, e.child_role_name AS reached,
               cycle_length + 1
        FROM walk w JOIN apply_role_edge_changes e ON e.organization_id = w.organization_id
            AND e.parent_role_name = w.reached
    ) ANTI JOIN recurring.walk USING (organization_id, parent_role_name, child_role_name, reached)
)
SELECT * EXCLUDE (reached) FROM walk WHERE reached = parent_role_name
