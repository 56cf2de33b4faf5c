-- uses: observed_grants
SELECT (3 - grouping(organization_id) - grouping(scope) - grouping(privilege))::INT AS level, organization_id, scope,
       privilege,
       count(*) AS grant_count, count(*) FILTER (with_grant) AS grantable, count(DISTINCT holder) AS role_count
FROM (
    SELECT *, CASE WHEN database_id IS NULL THEN 'warehouse' ELSE 'database' END AS scope,
           (organization_id, role_id) AS holder
    FROM observed_grants
)
GROUP BY ROLLUP (organization_id, scope, privilege)
