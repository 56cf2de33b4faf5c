-- uses: comparable_rows, grant_elements, observed_grants
SELECT organization_id, warehouse_id, database_id, role_id, privilege, with_grant,
       CASE string_agg(side, ' ' ORDER BY side)
           WHEN 'desired' THEN 'pending_add' WHEN 'desired observed' THEN 'already_added'
           WHEN 'desired recorded' THEN 'revoked_by_hand' WHEN 'observed recorded' THEN 'pending_remove'
           WHEN 'recorded' THEN 'already_removed' WHEN 'observed' THEN 'granted_by_hand' END AS state
FROM (
    SELECT organization_id, warehouse_id, database_id, role_id, privilege, with_grant, side
    FROM grant_elements SEMI JOIN comparable_rows USING (organization_id, address, side) WHERE privilege IS NOT NULL
    UNION
    SELECT g.*, 'observed' FROM observed_grants g
    JOIN comparable_rows s ON s.organization_id = g.organization_id AND s.warehouse_id = g.warehouse_id
     AND s.role_id = g.role_id AND s.database_id IS NOT DISTINCT FROM g.database_id
)
GROUP BY ALL HAVING count(*) < 3
