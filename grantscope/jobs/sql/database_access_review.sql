-- uses: effective_access
WITH reach AS (
    SELECT database_id, (principal_kind, principal_id) AS principal, privilege,
           privilege = 'MODIFY_DATABASE' AS administers
    FROM catalog_databases JOIN effective_access USING (organization_id, warehouse_id, database_id)
    UNION ALL
    SELECT d.database_id, (principal_kind, principal_id), privilege, privilege = 'FUTURE_MODIFY_DATABASE'
    FROM catalog_databases d JOIN effective_access e USING (organization_id, warehouse_id) WHERE e.database_id IS NULL
)
SELECT organization_id, database_id,
       count(DISTINCT principal) FILTER (privilege = 'FUTURE_SELECT') AS readers,
       count(DISTINCT principal) FILTER (privilege = 'FUTURE_UPDATE') AS writers,
       count(DISTINCT principal) FILTER (privilege = 'FUTURE_DROP_TABLE') AS droppers,
       count(DISTINCT principal) FILTER (administers) AS administrators
FROM catalog_databases LEFT JOIN reach USING (database_id) GROUP BY ALL
