SELECT DISTINCT *
FROM (SELECT organization_id, role_name AS parent_role_name, unnest(children) AS child_role_name FROM catalog_roles)
WHERE child_role_name IS NOT NULL
