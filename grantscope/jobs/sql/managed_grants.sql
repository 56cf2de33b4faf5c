-- uses: observed_grants, grant_rows
SELECT DISTINCT g.* FROM observed_grants g
JOIN grant_rows s ON s.organization_id = g.organization_id AND s.warehouse_id = g.warehouse_id
 AND s.database_id IS NOT DISTINCT FROM g.database_id AND s.role_id = g.role_id
WHERE side != 'legacy' AND complete
