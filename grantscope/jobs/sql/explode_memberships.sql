-- uses: membership_elements
SELECT DISTINCT organization_id, side, role_name, email, with_admin
FROM membership_elements WHERE role_name IS NOT NULL AND email IS NOT NULL
