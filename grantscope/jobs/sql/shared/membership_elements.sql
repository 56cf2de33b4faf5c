-- Every element of both e-mail lists, nulls included.
-- uses: membership_rows
SELECT *, true AS with_admin, unnest(admin_members) AS email FROM membership_rows
UNION ALL
SELECT *, false, unnest(members) FROM membership_rows
