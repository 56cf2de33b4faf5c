-- uses: listed_grants, polls
WITH runs AS (
    SELECT organization_id, target, role_id, privilege, with_grant, island, arg_min(seq, poll) AS first_seq,
           min(fetched_at) AS valid_from, max(poll) + 1 AS poll, count(*) AS sightings
    FROM (
        SELECT *, poll - row_number() OVER (
            PARTITION BY organization_id, target, role_id, privilege, with_grant ORDER BY poll) AS island
        FROM listed_grants
    )
    GROUP BY ALL
)
SELECT organization_id, target, role_id, privilege, with_grant, first_seq, valid_from, fetched_at AS valid_to, sightings
FROM runs LEFT JOIN (FROM polls WHERE kind = 'grants') USING (organization_id, target, poll)
