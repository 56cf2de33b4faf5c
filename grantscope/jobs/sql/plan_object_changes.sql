-- uses: object_pairs, validate_required
WITH compared AS (
    SELECT p.*, concat_ws(',',
        CASE WHEN kind = 'role' AND coalesce(d.force_destroy, false) != coalesce(o.force_destroy, false)
             THEN 'force_destroy' END,
        CASE WHEN kind != 'iam_role_mapping' AND d.name IS DISTINCT FROM o.name THEN 'name' END,
        CASE WHEN kind NOT IN ('role', 'storage_profile') AND d.parent_id IS DISTINCT FROM o.parent_id
            THEN 'parent_id' END,
        CASE WHEN kind = 'storage_profile' AND d.region IS DISTINCT FROM o.region THEN 'region' END,
        CASE WHEN kind IN ('storage_profile', 'iam_role_mapping') AND d.role_arn IS DISTINCT FROM o.role_arn
             THEN 'role_arn' END) AS differing, invalid
    FROM object_pairs p
    LEFT JOIN (SELECT DISTINCT organization_id, kind, address, true AS invalid FROM validate_required)
        USING (organization_id, kind, address)
)
SELECT organization_id, kind, address,
       CASE WHEN d IS NULL THEN 'delete' WHEN invalid THEN 'invalid' WHEN o IS NULL THEN 'create'
            WHEN differing = '' THEN 'same' WHEN kind = 'role' THEN 'update' WHEN kind = 'database' THEN 'replace'
            ELSE 'unsupported' END AS action,
       CASE WHEN action IN ('update', 'replace', 'unsupported') THEN differing END AS changed, o.object_id
FROM compared
