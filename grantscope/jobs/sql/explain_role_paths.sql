-- uses: assigned, links
WITH RECURSIVE walk(organization_id, principal_kind, principal_id, role_name, names)
USING KEY (organization_id, principal_kind, principal_id, role_name) AS (
    SELECT *, [role_name] FROM assigned
    UNION ALL
    FROM (
        SELECT w.organization_id, principal_kind, principal_id, parent AS role_name, min(list_append(names, parent))
        FROM walk w JOIN links l ON l.organization_id = w.organization_id AND child = w.role_name
        GROUP BY ALL
    ) ANTI JOIN recurring.walk USING (organization_id, principal_kind, principal_id, role_name)
)
SELECT * EXCLUDE (names), (len(names) - 1)::INT AS hops, array_to_string(names, ' > ') AS chain FROM walk
