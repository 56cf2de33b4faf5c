-- uses: polls
WITH sightings AS (
    SELECT organization_id, seq, fetched_at, doc ->> '$.id' AS role_id, target AS role_name
    FROM polls WHERE kind = 'role' AND role_id IS NOT NULL
)
SELECT organization_id, seq, 'renamed' AS event, fetched_at, role_id, role_name,
       lag(role_name) OVER (PARTITION BY organization_id, role_id ORDER BY fetched_at, seq) AS previous_value
FROM sightings QUALIFY previous_value != role_name
UNION ALL
SELECT organization_id, seq, 'recreated', fetched_at, role_id, role_name,
       lag(role_id) OVER (PARTITION BY organization_id, role_name ORDER BY fetched_at, seq) AS previous_value
FROM sightings QUALIFY previous_value != role_id
