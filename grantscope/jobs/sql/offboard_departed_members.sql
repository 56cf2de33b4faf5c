-- uses: member_entries, membership_elements
WITH departed AS (
    SELECT * FROM member_entries ANTI JOIN org_members USING (organization_id, member_id)
    WHERE member_id IS NOT NULL AND organization_id IN (SELECT organization_id FROM org_members)
), stale AS (
    SELECT organization_id, email FROM departed EXCEPT SELECT organization_id, email FROM org_members
), administered AS (
    SELECT role_id FROM member_entries SEMI JOIN org_members USING (organization_id, member_id) WHERE with_admin
)
SELECT organization_id, 'observed' AS side, NULL::VARCHAR AS address, role_name, member_id, NULL::VARCHAR AS email,
       with_admin, with_admin AND role_id NOT IN (FROM administered) AS last_admin
FROM departed
UNION
SELECT organization_id, side, address, role_name, NULL, email, with_admin, false
FROM membership_elements SEMI JOIN stale USING (organization_id, email)
