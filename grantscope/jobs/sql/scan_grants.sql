-- uses: current_documents, listed_grants
SELECT g.organization_id, CASE WHEN g.target = warehouse_id THEN 'warehouse' ELSE 'database' END AS scope, warehouse_id,
       CASE WHEN scope = 'database' THEN g.target END AS database_id, role_id, privilege, with_grant
FROM listed_grants g JOIN current_documents USING (seq)
