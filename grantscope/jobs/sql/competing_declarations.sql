-- uses: grant_rows, membership_rows
SELECT organization_id, kind, subject, count(*) AS declarations, string_agg(address, ',' ORDER BY address) AS addresses,
       count(DISTINCT [list_sort(list_distinct(coalesce(one, []))),
       list_sort(list_distinct(coalesce(two, [])))]) = 1 AS agree
FROM (
    SELECT organization_id, address, scope || '_grants' AS kind,
           warehouse_id || coalesce('/' || database_id, '') || '/' || role_id AS subject,
           privileges AS one, privileges_with_grant AS two
    FROM grant_rows WHERE side = 'desired' AND complete
    UNION ALL
    SELECT organization_id, address, 'membership', role_name, admin_members, members
    FROM membership_rows WHERE side = 'desired' AND role_name IS NOT NULL
)
GROUP BY ALL HAVING count(*) > 1
