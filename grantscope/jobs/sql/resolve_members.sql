-- uses: explode_memberships, member_directory
SELECT organization_id, role_name, email, with_admin, member_id, member_id IS NOT NULL AS resolved
FROM explode_memberships LEFT JOIN member_directory USING (organization_id, email)
WHERE side = 'desired'
