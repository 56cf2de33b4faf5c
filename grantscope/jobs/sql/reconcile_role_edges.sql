-- uses: diff_role_edges, observed_edges
SELECT * FROM diff_role_edges WHERE action = 'add'
UNION
SELECT * FROM diff_role_edges SEMI JOIN observed_edges USING (organization_id, parent_role_name, child_role_name)
