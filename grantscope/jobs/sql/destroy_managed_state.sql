-- uses: objects, grant_rows, membership_rows, observed_edges, member_entries
WITH tied AS (
    SELECT r.organization_id, r.role_name FROM catalog_roles r JOIN role_grants g USING (organization_id, role_id)
    WHERE NOT EXISTS (
        FROM grant_rows s
        WHERE s.side = 'recorded' AND s.complete AND s.organization_id = g.organization_id AND s.role_id = g.role_id
          AND s.warehouse_id = g.warehouse_id AND s.database_id IS NOT DISTINCT FROM g.database_id)
    UNION
    SELECT organization_id, unnest([parent_role_name, child_role_name]) FROM observed_edges e
    WHERE NOT EXISTS (
        FROM objects o
        WHERE side = 'recorded' AND kind = 'role_edge' AND o.organization_id = e.organization_id
          AND name = parent_role_name AND child_name = child_role_name)
    UNION
    SELECT organization_id, role_name FROM member_entries e
    WHERE member_id IS NOT NULL AND (with_admin OR NOT EXISTS (
        FROM membership_rows m
        WHERE side = 'recorded' AND m.organization_id = e.organization_id AND m.role_name = e.role_name))
)
SELECT o.organization_id, kind, address,
       CASE kind WHEN 'database' THEN 2 WHEN 'role' THEN 2 WHEN 'warehouse' THEN 3 WHEN 'storage_profile' THEN 4
            ELSE 1 END AS phase,
       kind = 'role' AND force_destroy IS NOT TRUE AND role_name IS NOT NULL AS blocked
FROM objects o
LEFT JOIN (FROM tied SEMI JOIN catalog_roles USING (organization_id, role_name)) t
  ON t.organization_id = o.organization_id AND role_name = name
WHERE side = 'recorded'
UNION ALL
SELECT organization_id, scope || '_grants', address, 1, false FROM grant_rows WHERE side = 'recorded'
UNION ALL
SELECT organization_id, 'membership', address, 1, false FROM membership_rows WHERE side = 'recorded'
