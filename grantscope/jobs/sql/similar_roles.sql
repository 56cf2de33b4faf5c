WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY role_id) AS size
    FROM (
        SELECT DISTINCT organization_id, role_id, [warehouse_id, database_id, privilege] AS permission
        FROM role_grants SEMI JOIN catalog_roles USING (organization_id, role_id)
    )
)
SELECT organization_id, a.role_id AS role_id_a, b.role_id AS role_id_b, count(*) AS shared,
       count(*) / (min(a.size + b.size) - count(*)) AS similarity
FROM sets a JOIN sets b USING (organization_id, permission)
WHERE a.role_id < b.role_id
GROUP BY ALL HAVING similarity >= 0.8
