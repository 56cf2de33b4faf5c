SELECT request_id, q.organization_id, ref_name AS bucket, storage_profile_id, account_id, region, role_arn, external_id,
       storage_profile_id IS NOT NULL AS resolved
FROM lookup_requests q LEFT JOIN storage_profiles p ON p.organization_id = q.organization_id AND p.bucket = ref_name
WHERE verb = 'lookup' AND kind = 'storage_profile'
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY storage_profile_id) = 1
