-- uses: grant_elements
SELECT DISTINCT organization_id, address, scope, attribute,
       CASE WHEN privilege IS NULL THEN 'null_privilege' ELSE 'unknown_privilege' END AS code, privilege AS value
FROM grant_elements
WHERE side = 'desired' AND (
    privilege IN ('FUTURE_SELECT', 'FUTURE_UPDATE', 'FUTURE_DROP_TABLE', 'FUTURE_MANAGE_GRANTS_DATABASE',
                  'FUTURE_MANAGE_GRANTS_TABLE')
    OR scope = 'database' AND privilege IN ('MODIFY_DATABASE', 'LIST_TABLES', 'CREATE_TABLE')
    OR scope = 'warehouse' AND privilege IN ('MODIFY_WAREHOUSE', 'LIST_DATABASES', 'CREATE_DATABASE',
        'FUTURE_MODIFY_DATABASE', 'FUTURE_LIST_TABLES', 'FUTURE_CREATE_TABLE', 'FUTURE_MODIFY_TABLE')
) IS NOT TRUE
