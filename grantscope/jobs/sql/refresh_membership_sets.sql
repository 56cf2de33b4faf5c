-- uses: membership_rows, member_entries, collect_memberships
WITH held AS (
    SELECT organization_id, role_name, list(DISTINCT email) FILTER (with_admin) AS admins,
           list(DISTINCT email) FILTER (NOT with_admin) AS others
    FROM member_entries WHERE email IS NOT NULL GROUP BY ALL
)
SELECT organization_id, address, role_name, c.admin_members, c.members,
       CASE WHEN c.members IS NULL THEN 'missing'
            WHEN list_sort(coalesce(admins, [])) = list_sort(list_distinct(coalesce(s.admin_members, [])))
             AND list_sort(coalesce(others, [])) = list_sort(list_distinct(coalesce(s.members, []))) THEN 'same'
            ELSE 'drifted' END AS status
FROM membership_rows s
LEFT JOIN collect_memberships c USING (organization_id, role_name)
LEFT JOIN held USING (organization_id, role_name)
WHERE side = 'recorded'
