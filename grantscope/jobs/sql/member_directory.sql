SELECT organization_id, email, first(member_id ORDER BY pos DESC) AS member_id, count(*) AS listings
FROM org_members WHERE email IS NOT NULL GROUP BY ALL
