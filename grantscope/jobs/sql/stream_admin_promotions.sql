-- uses: listed_members, member_entries
SELECT organization_id, role_name, member_id, count(role_id) > 0 AS was_member, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen
FROM listed_members l LEFT JOIN member_entries e USING (organization_id, role_name, member_id)
WHERE l.with_admin
GROUP BY ALL HAVING bool_or(e.with_admin) IS NOT TRUE
