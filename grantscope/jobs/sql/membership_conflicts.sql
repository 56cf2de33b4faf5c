-- uses: membership_elements
SELECT organization_id, address, email FROM membership_elements
WHERE side = 'desired' AND email IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT with_admin) = 2
