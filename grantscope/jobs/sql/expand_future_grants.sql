-- uses: observed_grants
SELECT organization_id, warehouse_id, d.database_id, role_id,
       CASE WHEN privilege IN ('FUTURE_MODIFY_DATABASE', 'FUTURE_LIST_TABLES', 'FUTURE_CREATE_TABLE')
            THEN replace(privilege, 'FUTURE_', '') ELSE privilege END AS privilege, with_grant
FROM observed_grants g JOIN catalog_databases d USING (organization_id, warehouse_id)
WHERE g.database_id IS NULL AND g.privilege IN (
    'FUTURE_MODIFY_DATABASE', 'FUTURE_LIST_TABLES', 'FUTURE_CREATE_TABLE', 'FUTURE_SELECT', 'FUTURE_UPDATE',
    'FUTURE_DROP_TABLE', 'FUTURE_MANAGE_GRANTS_DATABASE', 'FUTURE_MANAGE_GRANTS_TABLE')
