-- uses: polls, listed_members
WITH seen AS (
    SELECT as_of, seq
    FROM (
        SELECT *, unnest(['2025-03-05 00:00:00Z', '2025-03-08 00:00:00Z',
               '2025-03-12 00:00:00Z']::TIMESTAMPTZ[]) AS as_of
        FROM polls WHERE kind = 'role'
    )
    WHERE fetched_at <= as_of
    QUALIFY poll = max(poll) OVER (PARTITION BY as_of, organization_id, target)
)
SELECT as_of, organization_id, role_name, member_id, bool_or(with_admin) AS with_admin, fetched_at AS seen_at
FROM seen JOIN listed_members USING (seq) GROUP BY ALL
