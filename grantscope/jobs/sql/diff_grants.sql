-- uses: comparable_rows, grant_elements
SELECT organization_id, scope, warehouse_id, database_id, role_id, privilege, with_grant,
       CASE min(side) WHEN 'desired' THEN 'add' ELSE 'remove' END AS action,
       CASE min(side) WHEN 'desired' THEN 2 ELSE 1 END AS phase
FROM grant_elements SEMI JOIN comparable_rows USING (organization_id, address, side)
WHERE privilege IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT side) = 1
