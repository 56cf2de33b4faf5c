-- The distinct declared grant sets, with database_id cleared at warehouse scope.
SELECT DISTINCT * REPLACE (CASE WHEN scope = 'database' THEN database_id END AS database_id),
       warehouse_id IS NOT NULL AND role_id IS NOT NULL AND (scope = 'warehouse' OR database_id IS NOT NULL) AS complete
FROM grant_sets
WHERE side IN ('desired', 'recorded', 'legacy') AND scope IN ('database', 'warehouse')
