-- uses: current_documents
SELECT organization_id, target AS database_id, warehouse_id,
       CASE WHEN json_type(doc, '$.namespace') = 'ARRAY'
            THEN coalesce(array_to_string(doc ->> '$.namespace[*]', '.'), '') END AS database_name,
       doc ->> '$.properties.location' AS location, location IS NULL AS missing_location
FROM current_documents WHERE kind = 'database'
