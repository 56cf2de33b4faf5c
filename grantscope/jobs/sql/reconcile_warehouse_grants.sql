-- uses: grant_rows, grant_elements, observed_grants
WITH recorded AS (
    SELECT * FROM grant_rows
    ANTI JOIN (FROM grant_rows WHERE scope = 'warehouse' AND side = 'desired' AND NOT complete)
        USING (organization_id, address)
    WHERE scope = 'warehouse' AND side = 'recorded'
), wanted AS (
    SELECT organization_id, warehouse_id, role_id, privilege, with_grant
    FROM grant_elements WHERE side = 'desired' AND scope = 'warehouse' AND complete
), held AS (
    SELECT * EXCLUDE (database_id) FROM observed_grants SEMI JOIN recorded
           USING (organization_id, warehouse_id, role_id)
    WHERE database_id IS NULL
)
SELECT * FROM (
    SELECT *, 'remove' AS action, 1 AS phase FROM (FROM held EXCEPT FROM wanted)
    UNION ALL
    SELECT *, 'add', 2 FROM (FROM wanted EXCEPT FROM held)
) ANTI JOIN (FROM wanted WHERE privilege IS NULL) USING (organization_id, warehouse_id, role_id)
