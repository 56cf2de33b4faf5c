-- Both policies of each profile, as JSON where they are readable.
SELECT *, CASE WHEN json_type(CASE WHEN json_valid(text) THEN text END) = 'OBJECT' THEN text END::JSON AS doc
FROM (
    SELECT organization_id, storage_profile_id, bucket, unnest(['access', 'trust']) AS policy,
           unnest([access_policy, trust_policy]) AS text
    FROM storage_profiles
)
