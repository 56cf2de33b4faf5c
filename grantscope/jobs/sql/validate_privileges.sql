-- uses: grant_elements
SELECT DISTINCT organization_id, address, scope, attribute,
       CASE WHEN privilege IS NULL THEN 'null_privilege' ELSE 'unknown_privilege' END AS code, privilege AS value
FROM grant_elements
WHERE side = 'desired' AND (privilege IS NULL OR scope = 'database' AND privilege NOT IN (
    'MODIFY_DATABASE', 'LIST_TABLES', 'CREATE_TABLE', 'FUTURE_SELECT', 'FUTURE_UPDATE', 'FUTURE_DROP_TABLE'))
