-- uses: polls, listed_grants, grant_rows, explode_grants
WITH checks AS (
    SELECT DISTINCT p.organization_id, target, seq, fetched_at, role_id
    FROM polls p JOIN grant_rows s ON s.organization_id = p.organization_id
        AND coalesce(database_id, s.warehouse_id) = target
    WHERE kind = 'grants' AND verdict = 'good' AND side = 'desired' AND complete
), wanted AS (
    SELECT c.*, privilege, with_grant FROM checks c JOIN explode_grants USING (organization_id, role_id)
    WHERE side = 'desired' AND coalesce(database_id, warehouse_id) = target
), listed AS (
    SELECT c.*, privilege, with_grant FROM checks c JOIN listed_grants USING (seq, role_id)
)
SELECT organization_id, target, seq, fetched_at, role_id, count(*) FILTER (lacking) AS missing,
       count(*) FILTER (NOT lacking) AS extra
FROM (
    SELECT *, true AS lacking FROM (FROM wanted EXCEPT FROM listed)
    UNION ALL
    SELECT *, false FROM (FROM listed EXCEPT FROM wanted)
)
GROUP BY ALL
