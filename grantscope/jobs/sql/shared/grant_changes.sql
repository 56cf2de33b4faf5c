-- uses: reconcile_database_grants, reconcile_warehouse_grants
SELECT * FROM reconcile_database_grants UNION ALL BY NAME SELECT * FROM reconcile_warehouse_grants
