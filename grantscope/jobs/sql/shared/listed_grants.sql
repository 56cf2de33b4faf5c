-- uses: polls
SELECT DISTINCT organization_id, target, seq, fetched_at, poll, element ->> '$.role.id' AS role_id,
       element ->> '$.privilege' AS privilege, coalesce((element ->> '$.withGrant') = 'true', false) AS with_grant
FROM (SELECT *, unnest(doc -> '$[*]') AS element FROM polls WHERE kind = 'grants')
WHERE role_id IS NOT NULL AND privilege IS NOT NULL
