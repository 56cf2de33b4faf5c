-- The distinct responses with their verdict, and the body as JSON where it is good.
SELECT *, CASE WHEN verdict = 'good' THEN body END::JSON AS doc
FROM (
    SELECT DISTINCT *, CASE
        WHEN status = 404 THEN 'gone'
        WHEN status NOT BETWEEN 200 AND 299 THEN 'failed'
        WHEN json_type(CASE WHEN json_valid(body) THEN body END)
             = CASE WHEN kind IN ('warehouses', 'members', 'grants') THEN 'ARRAY' ELSE 'OBJECT' END THEN 'good'
        ELSE 'malformed' END AS verdict
    FROM api_responses
    WHERE kind IN ('warehouses', 'members', 'grants', 'database', 'role', 'storage_profile', 'service_account',
                   'iam_role_mapping')
)
