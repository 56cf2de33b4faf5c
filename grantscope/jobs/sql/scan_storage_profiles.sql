-- uses: current_documents
SELECT organization_id, target AS storage_profile_id, doc ->> '$.account_id' AS account_id,
       doc ->> '$.region' AS region,
       doc ->> '$.bucket' AS bucket, doc ->> '$.role_arn' AS role_arn, doc ->> '$.external_id' AS external_id
FROM current_documents WHERE kind = 'storage_profile'
