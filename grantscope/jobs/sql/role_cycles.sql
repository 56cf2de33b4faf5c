-- uses: lineage, links
SELECT up.organization_id, up.role_name, min(up.ancestor) AS cycle_name, count(*) AS cycle_size
FROM lineage up
JOIN lineage down ON down.organization_id = up.organization_id AND down.role_name = up.ancestor
    AND down.ancestor = up.role_name
LEFT JOIN links l ON l.organization_id = up.organization_id AND parent = up.role_name AND child = up.role_name
GROUP BY ALL HAVING count(*) > 1 OR count(parent) > 0
