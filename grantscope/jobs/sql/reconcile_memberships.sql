-- uses: membership_rows, membership_elements, member_entries, member_directory
WITH managed AS (
    SELECT organization_id, role_name, bool_or(side = 'desired') AS desired, bool_or(side = 'recorded') AS recorded,
           bool_or(side = 'desired' AND (admin_members IS NULL OR members IS NULL)) AS null_list
    FROM (
        FROM membership_rows
        ANTI JOIN (FROM membership_rows WHERE side = 'desired' AND role_name IS NULL) USING (organization_id, address)
    ) SEMI JOIN catalog_roles USING (organization_id, role_name)
    GROUP BY ALL
), pairs AS (
    SELECT * FROM (
        SELECT m.*, true AS wanted, email, with_admin
        FROM managed m JOIN membership_elements USING (organization_id, role_name) WHERE side = 'desired'
        UNION
        SELECT m.*, false, email, with_admin
        FROM managed m JOIN member_entries USING (organization_id, role_name) WHERE recorded
            AND (desired OR NOT with_admin)
    ) LEFT JOIN member_directory USING (organization_id, email)
), skipped AS (
    SELECT organization_id, role_name FROM pairs WHERE null_list OR (desired AND recorded AND member_id IS NULL)
    UNION
    SELECT organization_id, role_name FROM pairs WHERE wanted AND email IS NOT NULL
    GROUP BY organization_id, role_name, email HAVING count(*) = 2
)
SELECT organization_id, role_name, member_id, with_admin,
       CASE WHEN bool_or(wanted) THEN 'add' ELSE 'remove' END AS action,
       CASE WHEN bool_or(wanted) THEN 2 ELSE 1 END AS phase
FROM pairs ANTI JOIN skipped USING (organization_id, role_name)
WHERE member_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT wanted) = 1
