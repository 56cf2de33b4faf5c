-- uses: needed_actions, statements
WITH patterns AS (
    SELECT storage_profile_id, effect,
           translate(action, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS action_pattern,
           unnest(resources) AS resource_pattern
    FROM (SELECT *, unnest(actions) AS action FROM statements WHERE policy = 'access')
), applying AS (
    SELECT storage_profile_id, action, effect FROM needed_actions JOIN patterns USING (storage_profile_id)
    WHERE regexp_full_match(lower(action), replace(replace(regexp_escape(action_pattern), '\*', '.*'), '\?', '.'), 's')
      AND regexp_full_match(resource, replace(replace(regexp_escape(resource_pattern), '\*', '.*'), '\?', '.'), 's')
)
SELECT organization_id, storage_profile_id, action,
       CASE WHEN NOT bool_or(readable) THEN 'unreadable' WHEN bool_or(effect = 'Deny') THEN 'denied'
            WHEN bool_or(effect = 'Allow') THEN 'allowed' ELSE 'not_allowed' END AS verdict
FROM needed_actions LEFT JOIN applying USING (storage_profile_id, action) GROUP BY ALL
