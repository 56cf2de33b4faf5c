-- uses: deployed_policies, statements
WITH allowing AS (SELECT *, unnest(principals) AS principal FROM statements WHERE policy = 'trust'
    AND effect = 'Allow'),
     ours AS (FROM allowing WHERE principal = 'arn:aws:iam::000000000000:root')
SELECT organization_id, storage_profile_id, 'unreadable' AS code, NULL AS value
FROM deployed_policies WHERE policy = 'trust' AND doc IS NULL
UNION
SELECT organization_id, storage_profile_id, 'foreign_principal', principal
FROM allowing WHERE principal != 'arn:aws:iam::000000000000:root'
UNION (
    SELECT organization_id, storage_profile_id, 'missing_action', unnest(['sts:AssumeRole', 'sts:TagSession'])
    FROM deployed_policies WHERE policy = 'trust' AND doc IS NOT NULL
    EXCEPT
    SELECT organization_id, storage_profile_id, 'missing_action', unnest(actions) FROM ours
)
UNION
SELECT organization_id, storage_profile_id, 'wrong_external_id', external_id
FROM ours WHERE external_id IS DISTINCT FROM organization_id
UNION
SELECT organization_id, storage_profile_id, 'wrong_signer', signer
FROM ours WHERE signer IS DISTINCT FROM 'arn:aws:iam::000000000000:role/CatalogSigner*'
