-- uses: lineage, observed_grants
WITH above AS (FROM lineage EXCEPT SELECT organization_id, ancestor, role_name FROM lineage),
     named AS (SELECT g.*, role_name FROM observed_grants g JOIN catalog_roles USING (organization_id, role_id))
SELECT g.organization_id, g.role_id, g.warehouse_id, g.database_id, g.privilege, g.with_grant,
       min(ancestor) AS covered_by
FROM named g JOIN above USING (organization_id, role_name)
JOIN named c ON c.organization_id = g.organization_id AND c.role_name = ancestor AND c.warehouse_id = g.warehouse_id
 AND c.database_id IS NOT DISTINCT FROM g.database_id AND c.privilege = g.privilege
WHERE c.with_grant OR NOT g.with_grant
GROUP BY ALL
