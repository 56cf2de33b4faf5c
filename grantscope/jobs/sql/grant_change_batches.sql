-- uses: grant_changes
SELECT organization_id, warehouse_id, database_id, action, phase, count(*) AS entries,
       to_json(list({roleId: role_id, privilege: privilege, withGrant: with_grant}
                    ORDER BY with_grant, role_id, privilege))::VARCHAR AS body
FROM grant_changes GROUP BY ALL
