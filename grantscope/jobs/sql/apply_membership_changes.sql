-- uses: member_entries, reconcile_memberships
(
    SELECT organization_id, role_name, member_id, with_admin FROM member_entries WHERE member_id IS NOT NULL
    EXCEPT
    SELECT * EXCLUDE (action, phase) FROM reconcile_memberships WHERE action = 'remove'
)
UNION
SELECT * EXCLUDE (action, phase) FROM reconcile_memberships WHERE action = 'add'
