-- uses: deployed_policies, bucket_actions
SELECT organization_id, storage_profile_id, doc IS NOT NULL AS readable, need.action,
       'arn:aws:s3:::' || bucket || need.suffix AS resource
FROM (SELECT *, unnest((SELECT list(a) FROM bucket_actions a)) AS need FROM deployed_policies)
WHERE policy = 'access' AND bucket IS NOT NULL
