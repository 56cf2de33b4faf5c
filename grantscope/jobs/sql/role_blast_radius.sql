-- uses: lineage, assigned
SELECT r.organization_id, role_id, r.role_name, count(DISTINCT l.role_name) - 1 AS descendants,
       count(DISTINCT principal_id) FILTER (principal_kind = 'member') AS member_count,
       count(DISTINCT principal_id) FILTER (principal_kind = 'credential') AS credential_count,
       count(principal_id) = 0 AS unused
FROM catalog_roles r
JOIN lineage l ON l.organization_id = r.organization_id AND ancestor = r.role_name
LEFT JOIN assigned a ON a.organization_id = l.organization_id AND a.role_name = l.role_name
GROUP BY ALL
