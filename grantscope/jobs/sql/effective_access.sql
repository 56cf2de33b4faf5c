-- uses: assigned, lineage, observed_grants
SELECT a.organization_id, principal_kind, principal_id, warehouse_id, database_id, privilege,
       bool_or(with_grant) AS with_grant
FROM assigned a
JOIN lineage USING (organization_id, role_name)
JOIN catalog_roles r ON r.organization_id = a.organization_id AND r.role_name = ancestor
JOIN observed_grants g ON g.organization_id = a.organization_id AND g.role_id = r.role_id
GROUP BY ALL
