SELECT DISTINCT organization_id, role_id, role_name, entry.member_id, entry.email,
       coalesce(entry.with_admin, false) AS with_admin
FROM (SELECT *, unnest(role_members) AS entry FROM catalog_roles)
