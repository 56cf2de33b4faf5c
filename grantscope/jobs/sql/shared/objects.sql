-- The distinct declared objects of known sides and kinds.
SELECT DISTINCT * FROM declared_objects
WHERE side IN ('desired', 'recorded', 'legacy')
  AND kind IN ('storage_profile', 'warehouse', 'database', 'role', 'role_edge', 'service_account', 'iam_role_mapping')
