-- uses: object_pairs, plan_object_changes, role_delete_impact
WITH planned AS (
    SELECT p.*, action FROM object_pairs p JOIN plan_object_changes USING (organization_id, kind, address)
), in_use AS (
    SELECT organization_id, role_name FROM role_delete_impact WHERE member_count + edge_count + grant_count > 0
)
SELECT p.organization_id, kind, address, CASE WHEN action = 'delete' THEN 'blocked' ELSE action END AS action,
       o.object_id,
       CASE WHEN action = 'update' THEN d.name ELSE o.name END AS name,
       o.parent_id, o.region, o.role_arn, o.external_id, o.location,
       coalesce(CASE WHEN action = 'update' THEN d.force_destroy ELSE o.force_destroy END, false) AS force_destroy
FROM planned p LEFT JOIN in_use u ON u.organization_id = p.organization_id AND role_name = o.name
WHERE o IS NOT NULL AND action IN ('update', 'same', 'unsupported', 'invalid')
   OR action = 'delete' AND kind = 'role' AND o.force_destroy IS NOT TRUE AND role_name IS NOT NULL
UNION ALL
SELECT organization_id, kind, address, action, NULL,
       CASE WHEN kind = 'iam_role_mapping' THEN d.parent_id || '-' || d.role_arn ELSE d.name END,
       CASE WHEN kind NOT IN ('role', 'storage_profile') THEN d.parent_id END,
       CASE WHEN kind = 'storage_profile' THEN d.region END,
       CASE WHEN kind IN ('storage_profile', 'iam_role_mapping') THEN d.role_arn END,
       NULL, NULL, kind = 'role' AND d.force_destroy IS TRUE
FROM planned WHERE action IN ('create', 'replace')
