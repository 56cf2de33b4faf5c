-- The whole state is built for step 0, the snapshot, and for each instant at which the organization was polled.
-- uses: responses, credentials, observed_grants
WITH RECURSIVE replayed AS (
    SELECT *, dense_rank() OVER (PARTITION BY organization_id ORDER BY fetched_at) AS polled_in,
           CASE WHEN kind IN ('role', 'grants') THEN kind ELSE 'credential' END AS thing,
           CASE WHEN kind = 'grants' THEN warehouse_id END AS place
    FROM responses
    WHERE verdict IN ('good', 'gone') AND CASE
        WHEN kind = 'grants' THEN warehouse_id IS NOT NULL
        WHEN kind = 'role' THEN verdict = 'gone' OR (doc ->> '$.id') IS NOT NULL
        WHEN kind IN ('service_account', 'iam_role_mapping') THEN verdict = 'gone' OR (doc ->> '$.role_id') IS NOT NULL
    END
), steps AS (
    SELECT organization_id, polled_in AS step, fetched_at AS instant FROM replayed
    UNION
    SELECT organization_id, 0, NULL FROM catalog_roles
), latest AS MATERIALIZED (
    SELECT organization_id, step, thing, place, target, arg_max(seq, (fetched_at, seq)) AS seq
    FROM steps JOIN replayed USING (organization_id) WHERE polled_in <= step GROUP BY ALL
), roles_then AS MATERIALIZED (
    SELECT organization_id, step, role_name, role_id, children, [entry.member_id FOR entry IN role_members] AS members
    FROM catalog_roles JOIN steps USING (organization_id)
    ANTI JOIN (SELECT *, target AS role_name FROM latest WHERE thing = 'role') USING (organization_id, step, role_name)
    UNION ALL
    SELECT l.organization_id, step, l.target, doc ->> '$.id', doc ->> '$.children[*].name', doc ->> '$.members[*].id'
    FROM latest l JOIN replayed USING (seq) WHERE kind = 'role' AND verdict = 'good'
), credentials_then AS (
    SELECT organization_id, step, credential_id, role_id
    FROM credentials JOIN steps USING (organization_id)
    ANTI JOIN (SELECT *, target AS credential_id FROM latest WHERE thing = 'credential')
        USING (organization_id, step, credential_id)
    UNION ALL
    SELECT l.organization_id, step, l.target, doc ->> '$.role_id'
    FROM latest l JOIN replayed USING (seq) WHERE l.thing = 'credential'
), grants_then AS (
    SELECT g.organization_id, step, warehouse_id, database_id, role_id, privilege, with_grant
    FROM observed_grants g JOIN steps s USING (organization_id)
    ANTI JOIN latest l ON thing = 'grants' AND l.organization_id = g.organization_id AND l.step = s.step
        AND place = warehouse_id AND nullif(target, place) IS NOT DISTINCT FROM database_id
    UNION ALL
    SELECT organization_id, step, place, nullif(target, place), role_id, privilege, with_grant
    FROM latest JOIN (
        SELECT seq, element ->> '$.role.id' AS role_id, element ->> '$.privilege' AS privilege,
               coalesce((element ->> '$.withGrant') = 'true', false) AS with_grant
        FROM (SELECT seq, unnest(doc -> '$[*]') AS element FROM replayed WHERE kind = 'grants')
    ) USING (seq) WHERE privilege IS NOT NULL
), held AS (
    (SELECT organization_id, step, 'member' AS principal_kind, unnest(members) AS principal_id, role_name
     FROM roles_then
     UNION
     SELECT organization_id, step, 'credential', credential_id, role_name
     FROM credentials_then JOIN roles_then USING (organization_id, step, role_id))
    UNION
    SELECT organization_id, step, principal_kind, principal_id, parent
    FROM held JOIN (SELECT organization_id, step, role_name AS parent, unnest(children) AS role_name FROM roles_then)
        USING (organization_id, step, role_name)
), access_then AS (
    SELECT organization_id, principal_kind, principal_id, warehouse_id, database_id, privilege, step,
           bool_or(with_grant) AS with_grant
    FROM held JOIN roles_then USING (organization_id, step, role_name)
    JOIN grants_then USING (organization_id, step, role_id) WHERE principal_id IS NOT NULL GROUP BY ALL
), runs AS (
    SELECT * EXCLUDE (step), min(step) AS opening, max(step) + 1 AS closing
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY organization_id, principal_kind, principal_id, warehouse_id,
                                                         database_id, privilege, with_grant ORDER BY step) AS run
        FROM access_then
    ) GROUP BY ALL
)
SELECT runs.* EXCLUDE (run, opening, closing), a.instant AS valid_from, b.instant AS valid_to
FROM runs JOIN steps a ON a.organization_id = runs.organization_id AND a.step = opening
LEFT JOIN steps b ON b.organization_id = runs.organization_id AND b.step = closing
