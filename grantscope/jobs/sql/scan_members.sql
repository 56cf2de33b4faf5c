-- uses: current_documents
SELECT organization_id, target AS page, pos, element ->> '$.id' AS member_id, element ->> '$.email' AS email
FROM (
    SELECT *, unnest(doc -> '$[*]') AS element, unnest(range(entries)) AS pos
    FROM current_documents WHERE kind = 'members'
)
