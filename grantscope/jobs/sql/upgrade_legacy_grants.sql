-- uses: grant_rows
SELECT organization_id, address, warehouse_id, d.database_id, r.role_id,
       warehouse_id || '/' || d.database_id || '/' || r.role_id AS id,
       list_aggr(list_sort(list_distinct(privileges)), 'string_agg', ',') AS privileges,
       list_aggr(list_sort(list_distinct(privileges_with_grant)), 'string_agg', ',') AS privileges_with_grant,
       id IS NOT NULL AS resolved
FROM grant_rows
LEFT JOIN catalog_roles r USING (organization_id, role_name)
LEFT JOIN catalog_databases d USING (organization_id, warehouse_id, database_name)
WHERE side = 'legacy' AND scope = 'database'
