-- uses: observed_grants
SELECT organization_id, CASE WHEN database_id IS NULL THEN 'warehouse' ELSE 'database' END AS scope, warehouse_id,
       database_id, role_id, warehouse_id || coalesce('/' || database_id, '') || '/' || role_id AS id,
       string_agg(privilege, ',' ORDER BY privilege) FILTER (NOT with_grant) AS privileges,
       string_agg(privilege, ',' ORDER BY privilege) FILTER (with_grant) AS privileges_with_grant
FROM observed_grants GROUP BY ALL
