-- uses: observed_edges, diff_role_edges
SELECT * EXCLUDE (observed), observed IS NULL AS added
FROM (
    (FROM observed_edges EXCEPT SELECT * EXCLUDE (action, phase) FROM diff_role_edges WHERE action = 'remove')
    UNION
    SELECT * EXCLUDE (action, phase) FROM diff_role_edges WHERE action = 'add'
)
LEFT JOIN (SELECT *, true AS observed FROM observed_edges) USING (organization_id, parent_role_name, child_role_name)
