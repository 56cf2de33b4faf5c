-- uses: current_documents
SELECT organization_id, kind, credential_id, coalesce(name, role_id || '-' || aws_role_arn) AS name, role_id,
       aws_role_arn
FROM (
    SELECT organization_id, kind, target AS credential_id, doc ->> '$.name' AS name, doc ->> '$.role_id' AS role_id,
           CASE WHEN kind = 'iam_role_mapping' THEN doc ->> '$.aws_role_arn' END AS aws_role_arn
    FROM current_documents WHERE kind IN ('service_account', 'iam_role_mapping')
)
