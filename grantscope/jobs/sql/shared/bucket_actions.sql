-- The actions of the read-write policy, what follows the bucket in their resource, and whether they only read.
SELECT * FROM (VALUES
    ('s3:ListBucket', '', true), ('s3:GetBucketLocation', '', true), ('s3:GetBucketNotification', '', true),
    ('s3:PutBucketNotification', '', false), ('s3:PutObject', '/*', false), ('s3:GetObject', '/*', true),
    ('s3:DeleteObject', '/*', false), ('s3:PutObjectAcl', '/*', false), ('s3:AbortMultipartUpload', '/*', false)
) AS t(action, suffix, reads)
