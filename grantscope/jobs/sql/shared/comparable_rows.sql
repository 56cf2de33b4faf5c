-- uses: grant_rows
SELECT * FROM grant_rows
ANTI JOIN (SELECT * FROM grant_rows WHERE side = 'legacy' OR (side = 'desired' AND NOT complete))
    USING (organization_id, address)
WHERE complete
