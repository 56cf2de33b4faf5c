-- Every element of both privilege lists, nulls included.
-- uses: grant_rows
SELECT *, 'privileges' AS attribute, false AS with_grant, unnest(privileges) AS privilege FROM grant_rows
UNION ALL
SELECT *, 'privileges_with_grant', true, unnest(privileges_with_grant) FROM grant_rows
