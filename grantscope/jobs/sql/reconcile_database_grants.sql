-- uses: grant_rows, grant_elements, observed_grants, upgrade_legacy_grants, validate_privileges
WITH used AS (
    SELECT * FROM grant_rows
    ANTI JOIN (FROM grant_rows WHERE scope = 'database' AND side = 'desired' AND NOT complete)
        USING (organization_id, address)
    WHERE scope = 'database'
), recorded AS (
    SELECT organization_id, warehouse_id, database_id, role_id FROM used WHERE side = 'recorded'
    UNION
    SELECT organization_id, warehouse_id, database_id, role_id
    FROM upgrade_legacy_grants SEMI JOIN used USING (organization_id, address)
), wanted AS (
    SELECT organization_id, warehouse_id, database_id, role_id, privilege, with_grant
    FROM grant_elements WHERE side = 'desired' AND scope = 'database' AND complete
), held AS (
    SELECT * FROM observed_grants SEMI JOIN recorded USING (organization_id, warehouse_id, database_id, role_id)
), skipped AS (
    SELECT * FROM used SEMI JOIN validate_privileges USING (organization_id, address) WHERE side = 'desired'
)
SELECT * FROM (
    SELECT *, 'remove' AS action, 1 AS phase FROM (FROM held EXCEPT FROM wanted)
    UNION ALL
    SELECT *, 'add', 2 FROM (FROM wanted EXCEPT FROM held)
) ANTI JOIN skipped USING (organization_id, warehouse_id, database_id, role_id)
