-- The desired and recorded edges, except at addresses whose desired row lacks a name.
-- uses: objects
SELECT DISTINCT side, organization_id, name AS parent_role_name, child_name AS child_role_name
FROM objects
ANTI JOIN (
    SELECT * FROM objects WHERE kind = 'role_edge' AND side = 'desired' AND (name IS NULL OR child_name IS NULL)
) USING (organization_id, address)
WHERE kind = 'role_edge' AND name IS NOT NULL AND child_name IS NOT NULL
