-- uses: polls, listed_grants
WITH now AS (SELECT organization_id, target, poll, role_id, privilege, with_grant FROM listed_grants),
     earlier AS (SELECT * REPLACE (poll + 1 AS poll) FROM now)
SELECT organization_id, target, seq, fetched_at, role_id, privilege, with_grant, action
FROM (
    SELECT *, 'add' AS action FROM (FROM now EXCEPT FROM earlier)
    UNION ALL
    SELECT *, 'remove' FROM (FROM earlier EXCEPT FROM now)
) JOIN polls USING (organization_id, target, poll)
WHERE kind = 'grants' AND poll > 1
