-- uses: links
WITH RECURSIVE neighbours AS (
    FROM links UNION SELECT organization_id, child, parent FROM links
), walk AS (
    SELECT organization_id, role_name, role_name AS reached FROM catalog_roles
    UNION
    SELECT w.organization_id, role_name, child
    FROM walk w JOIN neighbours n ON n.organization_id = w.organization_id AND parent = reached
)
SELECT organization_id, role_name, min(reached) AS family_name, count(*) AS family_size FROM walk GROUP BY ALL
