-- uses: membership_rows, membership_elements
SELECT organization_id, role_name, email, with_admin,
       CASE min(side) WHEN 'desired' THEN 'add' ELSE 'remove' END AS action,
       CASE min(side) WHEN 'desired' THEN 2 ELSE 1 END AS phase
FROM membership_elements
ANTI JOIN (FROM membership_rows WHERE side = 'desired' AND role_name IS NULL) USING (organization_id, address)
WHERE role_name IS NOT NULL AND email IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT side) = 1
