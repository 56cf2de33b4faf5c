-- uses: objects, credentials
WITH recorded AS (
    FROM objects WHERE side = 'recorded' AND kind != 'role_edge'
), found AS (
    SELECT o.* REPLACE (p.bucket AS name, p.region AS region, p.role_arn AS role_arn, p.external_id AS external_id),
           false AS homeless
    FROM recorded o JOIN storage_profiles p ON p.organization_id = o.organization_id AND storage_profile_id = object_id
    WHERE o.kind = 'storage_profile'
    UNION ALL
    SELECT o.* REPLACE (coalesce(warehouse_name, o.name) AS name, storage_profile_id AS parent_id), false
    FROM recorded o JOIN warehouses w ON w.organization_id = o.organization_id AND warehouse_id = object_id
    WHERE o.kind = 'warehouse'
    UNION ALL
    SELECT o.* REPLACE (database_name AS name, coalesce(d.location, o.location) AS location), d.location IS NULL
    FROM recorded o
    JOIN catalog_databases d ON d.organization_id = o.organization_id AND database_id = object_id
        AND warehouse_id = parent_id
    WHERE o.kind = 'database'
    UNION ALL
    SELECT o.*, false FROM recorded o JOIN catalog_roles r ON r.organization_id = o.organization_id AND role_name = name
    WHERE o.kind = 'role'
    UNION ALL
    SELECT o.* REPLACE (coalesce(c.name, o.name) AS name, coalesce(role_id, parent_id) AS parent_id), false
    FROM recorded o JOIN credentials c ON c.organization_id = o.organization_id AND credential_id = object_id
    WHERE o.kind IN ('service_account', 'iam_role_mapping')
), unchanged AS (
    SELECT organization_id, address, true AS same FROM (SELECT * EXCLUDE (homeless) FROM found INTERSECT FROM recorded)
)
SELECT organization_id, address, kind, status, object_id, name, parent_id, region, role_arn, external_id, location
FROM (
    SELECT *, CASE WHEN homeless THEN 'no_location' WHEN same THEN 'same' ELSE 'drifted' END AS status
    FROM found LEFT JOIN unchanged USING (organization_id, address)
    UNION ALL BY NAME
    SELECT *, 'missing' AS status FROM recorded ANTI JOIN found USING (organization_id, address)
    WHERE kind != 'database'
)
