-- uses: validate_required, validate_privileges, membership_conflicts
SELECT * FROM validate_required
UNION ALL
SELECT organization_id, scope || '_grants', address, attribute, code, value FROM validate_privileges
UNION ALL
SELECT organization_id, 'membership', address, 'members', 'member_conflict', email FROM membership_conflicts
