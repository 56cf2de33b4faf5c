SELECT organization_id, database_id, location, bucket,
       CASE WHEN location IS NULL THEN 'no_location' WHEN bucket IS NULL THEN 'no_bucket'
            WHEN location != 's3://' || bucket AND NOT starts_with(location, 's3://' || bucket || '/')
                THEN 'outside_bucket'
            WHEN EXISTS (FROM storage_profiles o WHERE o.bucket = p.bucket AND o.organization_id != p.organization_id)
            THEN 'shared_bucket' ELSE 'ok' END AS status
FROM catalog_databases
LEFT JOIN warehouses USING (organization_id, warehouse_id)
LEFT JOIN storage_profiles p USING (organization_id, storage_profile_id)
