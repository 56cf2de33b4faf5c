-- uses: needed_actions, statements
WITH expected AS (
    SELECT organization_id, storage_profile_id, 'Allow' AS effect, action, resource FROM needed_actions WHERE readable
), deployed AS (
    FROM (
        SELECT organization_id, storage_profile_id, effect, action, unnest(resources) AS resource
        FROM (SELECT *, unnest(actions) AS action FROM statements WHERE policy = 'access' AND bucket IS NOT NULL)
    ) WHERE effect || action || resource IS NOT NULL
)
SELECT *, 'missing' AS drift FROM (FROM expected EXCEPT FROM deployed)
UNION ALL
SELECT *, 'extra' FROM (FROM deployed EXCEPT FROM expected)
UNION ALL
SELECT DISTINCT organization_id, storage_profile_id, NULL, NULL, NULL,
       'unreadable' FROM needed_actions WHERE NOT readable
