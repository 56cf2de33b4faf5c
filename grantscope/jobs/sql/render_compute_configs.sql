-- uses: warehouse_answers
SELECT request_id, organization_id, warehouse_id,
       CASE WHEN line[1] = 'iceberg.enabled' THEN 'iceberg-defaults' ELSE 'spark-defaults' END AS classification,
       line[1] AS property, line[2] AS value
FROM (
    SELECT *, coalesce(warehouse_name, '') AS name, 'spark.sql.catalog.' || name AS prefix, unnest([
        ['iceberg.enabled', 'true'],
        [prefix, 'org.apache.iceberg.spark.SparkCatalog'],
        [prefix || '.catalog-impl', 'org.apache.iceberg.rest.RESTCatalog'],
        [prefix || '.rest.sigv4-enabled', 'true'],
        [prefix || '.uri', 'https://gateway.' || coalesce(region, '') || '.catalog.example/ws/'],
        [prefix || '.warehouse', name],
        ['spark.sql.defaultCatalog', name],
        ['spark.sql.extensions', 'org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions']
    ]) AS line
    FROM warehouse_answers WHERE kind = 'compute_config' AND resolved
)
