-- uses: bucket_actions
WITH buckets AS (
    SELECT organization_id, bucket FROM storage_profiles WHERE bucket IS NOT NULL
    UNION
    SELECT organization_id, ref_name FROM lookup_requests WHERE verb = 'lookup' AND kind = 'iam_policy'
           AND ref_name IS NOT NULL
), allowed AS (
    SELECT list((policy, action, suffix)) AS lines
    FROM (SELECT *, unnest(['read_write', 'read_only']) AS policy FROM bucket_actions)
    WHERE reads OR policy = 'read_write'
)
SELECT organization_id, bucket, line[1] AS policy, line[2] AS action, '2012-10-17' AS version, 'Allow' AS effect,
       'arn:aws:s3:::' || bucket || line[3] AS resource, NULL AS principal, NULL AS external_id, NULL AS signer
FROM (SELECT *, unnest((SELECT lines FROM allowed)) AS line FROM buckets)
UNION ALL
SELECT organization_id, bucket, 'trust', unnest(['sts:AssumeRole', 'sts:TagSession']), '2008-10-17', 'Allow', NULL,
       'arn:aws:iam::000000000000:root', organization_id, 'arn:aws:iam::000000000000:role/CatalogSigner*'
FROM buckets
