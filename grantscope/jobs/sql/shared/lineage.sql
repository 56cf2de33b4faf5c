-- Each role with itself and every role from which edges lead to it.
-- uses: links
WITH RECURSIVE walk AS (
    SELECT organization_id, role_name, role_name AS ancestor FROM catalog_roles
    UNION
    SELECT w.organization_id, role_name, parent
    FROM walk w JOIN links l ON l.organization_id = w.organization_id AND child = ancestor
)
SELECT * FROM walk
