-- uses: grant_elements
SELECT DISTINCT organization_id, side, scope, warehouse_id, database_id, role_id, privilege, with_grant
FROM grant_elements WHERE side != 'legacy' AND complete AND privilege IS NOT NULL
