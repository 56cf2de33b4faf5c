-- uses: member_entries, credentials
SELECT organization_id, 'member' AS principal_kind, member_id AS principal_id, role_name
FROM member_entries WHERE member_id IS NOT NULL
UNION
SELECT organization_id, 'credential', credential_id, role_name
FROM credentials JOIN catalog_roles USING (organization_id, role_id)
