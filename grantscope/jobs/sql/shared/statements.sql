-- uses: deployed_policies
SELECT organization_id, storage_profile_id, bucket, policy, s ->> '$.Effect' AS effect,
       CASE json_type(s, '$.Action') WHEN 'ARRAY' THEN s ->> '$.Action[*]' ELSE [s ->> '$.Action'] END AS actions,
       CASE json_type(s, '$.Resource') WHEN 'ARRAY' THEN s ->> '$.Resource[*]'
           ELSE [s ->> '$.Resource'] END AS resources,
       CASE WHEN json_type(s, '$.Principal') = 'VARCHAR' THEN [s ->> '$.Principal']
            WHEN json_type(s, '$.Principal.AWS') = 'ARRAY' THEN s ->> '$.Principal.AWS[*]'
            ELSE [s ->> '$.Principal.AWS'] END AS principals,
       s ->> '$.Condition.StringEquals."sts:ExternalId"' AS external_id,
       s ->> '$.Condition.ArnLike."aws:PrincipalArn"' AS signer
FROM (
    SELECT *, unnest(CASE json_type(doc, '$.Statement') WHEN 'ARRAY' THEN json_extract(doc, '$.Statement[*]')
                     ELSE [json_extract(doc, '$.Statement')] END) AS s
    FROM deployed_policies
)
