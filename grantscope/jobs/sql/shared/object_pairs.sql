-- Each address's desired row (d) and old row (o): the recorded one, or else the legacy one.
-- uses: objects
SELECT organization_id, kind, address, d, o
FROM (SELECT organization_id, kind, address, r AS d FROM objects r WHERE side = 'desired')
FULL JOIN (
    SELECT organization_id, kind, address, r AS o FROM objects r WHERE side != 'desired'
    QUALIFY row_number() OVER (PARTITION BY organization_id, kind, address ORDER BY side = 'legacy') = 1
) USING (organization_id, kind, address)
WHERE kind != 'role_edge'
