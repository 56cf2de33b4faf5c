-- uses: reconcile_memberships
SELECT organization_id, role_name, action, phase, count(*) AS entries,
       '[' || string_agg(
           CASE action WHEN 'add' THEN to_json({memberId: member_id, withAdmin: with_admin})
               ELSE to_json(member_id) END,
           ',' ORDER BY with_admin DESC, member_id) || ']' AS body
FROM reconcile_memberships GROUP BY ALL
