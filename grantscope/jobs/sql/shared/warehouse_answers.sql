-- The warehouse that each warehouse or compute_config lookup means.
WITH asked AS (FROM lookup_requests WHERE verb = 'lookup' AND kind IN ('warehouse', 'compute_config')),
candidates AS (
    SELECT request_id, w.* FROM asked JOIN warehouses w USING (organization_id) WHERE ref_id = warehouse_id
    UNION ALL
    SELECT request_id, w.* FROM asked JOIN warehouses w USING (organization_id)
    WHERE ref_id IS NULL AND ref_name = warehouse_name AND ref_name != ''
)
SELECT kind, request_id, organization_id, warehouse_id, warehouse_name, storage_profile_id, region,
       warehouse_id IS NOT NULL AS resolved
FROM asked LEFT JOIN candidates USING (request_id, organization_id)
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY pos) = 1
