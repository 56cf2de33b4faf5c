-- uses: member_entries
SELECT organization_id, role_name,
       coalesce(string_agg(DISTINCT email, ',' ORDER BY email) FILTER (with_admin), '') AS admin_members,
       coalesce(string_agg(DISTINCT email, ',' ORDER BY email) FILTER (NOT with_admin), '') AS members
FROM catalog_roles LEFT JOIN member_entries USING (organization_id, role_name) GROUP BY ALL
