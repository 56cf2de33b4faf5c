SELECT request_id, q.organization_id, ref_name AS role_name, role_id, role_id IS NOT NULL AS resolved
FROM lookup_requests q LEFT JOIN catalog_roles r ON r.organization_id = q.organization_id AND r.role_name = ref_name
WHERE verb = 'lookup' AND kind = 'role'
