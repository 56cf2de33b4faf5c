-- uses: observed_grants, grant_changes
(FROM observed_grants EXCEPT SELECT * EXCLUDE (action, phase) FROM grant_changes WHERE action = 'remove')
UNION
SELECT * EXCLUDE (action, phase) FROM grant_changes WHERE action = 'add'
