SELECT DISTINCT organization_id, warehouse_id, database_id, role_id, privilege,
       coalesce(with_grant, false) AS with_grant
FROM role_grants
