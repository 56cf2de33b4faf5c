-- uses: polls
SELECT DISTINCT organization_id, target AS role_name, seq, fetched_at, element ->> '$.id' AS member_id,
       element ->> '$.email' AS email, coalesce((element ->> '$.withAdmin') = 'true', false) AS with_admin
FROM (SELECT *, unnest(doc -> '$.members[*]') AS element FROM polls WHERE kind = 'role')
WHERE member_id IS NOT NULL
