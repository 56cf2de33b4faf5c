-- uses: effective_access, overlapping_database_locations
WITH granted AS (
    SELECT DISTINCT d.database_id, privilege, organization_id AS principal_organization_id, principal_kind, principal_id
    FROM catalog_databases d JOIN effective_access e USING (organization_id, warehouse_id)
    WHERE privilege IN ('FUTURE_SELECT', 'FUTURE_UPDATE') AND coalesce(e.database_id, d.database_id) = d.database_id
), covers AS (
    SELECT outer_database_id AS via, inner_database_id AS covered FROM overlapping_database_locations
    UNION ALL
    SELECT inner_database_id, outer_database_id FROM overlapping_database_locations WHERE relation = 'same'
), reaching AS (
    SELECT covered AS database_id, granted.* EXCLUDE (database_id), count(*) AS routes, min(via) AS via_database_id
    FROM covers JOIN granted ON via = granted.database_id GROUP BY ALL
)
SELECT organization_id, reaching.*
FROM reaching JOIN catalog_databases USING (database_id)
ANTI JOIN granted USING (database_id, privilege, principal_organization_id, principal_kind, principal_id)
