-- uses: grant_rows, collect_grants
SELECT s.organization_id, address, s.scope, concat_ws('/', s.warehouse_id, s.database_id, s.role_id) AS id,
       c.privileges, c.privileges_with_grant,
       c.privileges IS DISTINCT FROM list_aggr(list_sort(list_distinct(s.privileges)), 'string_agg', ',')
       OR c.privileges_with_grant IS DISTINCT FROM
          list_aggr(list_sort(list_distinct(s.privileges_with_grant)), 'string_agg', ',') AS drifted
FROM grant_rows s
LEFT JOIN collect_grants c ON c.organization_id = s.organization_id AND c.warehouse_id = s.warehouse_id
 AND c.role_id = s.role_id AND c.database_id IS NOT DISTINCT FROM s.database_id
WHERE side = 'recorded' AND complete
