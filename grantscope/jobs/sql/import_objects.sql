-- uses: credentials, observed_edges
WITH asked AS (
    SELECT *, string_split(ref_id, '/') AS pieces,
           CASE WHEN kind = 'database_grants' THEN 3 WHEN kind IN ('database', 'role_edge') THEN 2 ELSE 1 END AS arity,
           array_to_string(pieces[arity:], '/') AS rest
    FROM lookup_requests
    WHERE verb = 'import' AND kind IN ('storage_profile', 'warehouse', 'database', 'role', 'role_edge',
    'service_account',
                                       'iam_role_mapping', 'membership', 'database_grants', 'warehouse_grants')
), looked_up AS (
    SELECT *, CASE
        WHEN kind = 'storage_profile' THEN (
            SELECT min(storage_profile_id) FROM storage_profiles WHERE organization_id = a.organization_id
                   AND bucket = ref_id)
        WHEN kind = 'warehouse' THEN (
            SELECT warehouse_id FROM warehouses WHERE organization_id = a.organization_id AND warehouse_id = ref_id)
        WHEN kind = 'database' THEN (
            SELECT database_id FROM catalog_databases
            WHERE organization_id = a.organization_id AND warehouse_id = pieces[1] AND database_id = rest)
        WHEN kind IN ('role', 'membership') THEN (
            SELECT role_id FROM catalog_roles WHERE organization_id = a.organization_id AND role_name = ref_id)
        WHEN kind = 'role_edge' THEN (
            SELECT ref_id FROM observed_edges
            WHERE organization_id = a.organization_id AND parent_role_name = pieces[1] AND child_role_name = rest)
        WHEN kind = 'service_account' THEN (
            SELECT credential_id FROM credentials c
            WHERE organization_id = a.organization_id AND c.kind = 'service_account' AND credential_id = ref_id)
        WHEN kind = 'database_grants' THEN (
            SELECT warehouse_id || '/' || database_id FROM catalog_databases
            WHERE organization_id = a.organization_id AND warehouse_id = pieces[1] AND database_id = pieces[2]
        ) || '/' || (SELECT role_id FROM catalog_roles WHERE organization_id = a.organization_id AND role_name = rest)
        END AS found
    FROM asked a
)
SELECT request_id, organization_id, kind,
       CASE WHEN kind IN ('iam_role_mapping', 'warehouse_grants') THEN 'unsupported'
            WHEN ref_id IS NULL OR len(pieces) < arity THEN 'bad_arity'
            WHEN kind = 'database'
             AND NOT regexp_full_match(ref_id || '/', '([0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}/){2}')
                 THEN 'bad_uuid'
            WHEN found IS NULL THEN 'not_found' ELSE 'imported' END AS status,
       CASE WHEN status = 'imported' THEN found END AS object_id
FROM looked_up
