-- uses: current_documents, listed_members
WITH roles AS (
    SELECT organization_id, target AS role_name, doc ->> '$.id' AS role_id, seq, doc
    FROM current_documents WHERE kind = 'role'
)
SELECT organization_id, role_name, 'role' AS record, role_id FROM roles
UNION ALL BY NAME
SELECT DISTINCT organization_id, role_name, 'edge' AS record, role_id, child_role_name
FROM (SELECT *, unnest(doc ->> '$.children[*].name') AS child_role_name FROM roles) WHERE child_role_name IS NOT NULL
UNION ALL BY NAME
SELECT organization_id, role_name, 'membership' AS record, role_id, member_id, email, with_admin
FROM roles JOIN listed_members USING (organization_id, role_name, seq)
