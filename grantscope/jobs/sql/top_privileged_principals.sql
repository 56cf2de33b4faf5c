-- uses: effective_access
SELECT organization_id,
       row_number() OVER (
           PARTITION BY organization_id ORDER BY permissions DESC, grantable DESC, principal_kind,
           principal_id)::INT AS place,
       principal_kind, principal_id, permissions, grantable
FROM (
    SELECT organization_id, principal_kind, principal_id, count(*) AS permissions,
           count(*) FILTER (with_grant) AS grantable
    FROM effective_access GROUP BY ALL
)
QUALIFY place <= 10
