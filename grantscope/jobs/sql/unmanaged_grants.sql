-- uses: observed_grants, managed_grants, grant_rows
SELECT *, EXISTS (
    FROM grant_rows s
    WHERE side != 'legacy' AND complete AND s.organization_id = g.organization_id AND s.warehouse_id = g.warehouse_id
      AND s.database_id IS NOT DISTINCT FROM g.database_id) AS target_managed
FROM (FROM observed_grants EXCEPT FROM managed_grants) g
