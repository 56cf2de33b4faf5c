"""Build the cluster configuration that connects Spark to a warehouse through the catalog's gateway."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.lookups import REQUEST_KEY
from grantscope.functions.columns import make_struct

# Placeholder URI; pass the real gateway as an option. {region} is replaced with the warehouse's region.
URI_TEMPLATE = "https://gateway.{region}.catalog.example/ws/"

_CONFIG_SCHEMA = (
    "array<struct<Classification: string, Properties: map<string, string>>>"
)


def _config_block(
    classification: str, properties: list[tuple[Column | str, Column | str]]
) -> Column:
    entries = F.create_map(*(F.lit(item) for pair in properties for item in pair))
    return make_struct(Classification=classification, Properties=entries)


def build_compute_configs(
    lookup_results: DataFrame, uri_template: str = URI_TEMPLATE
) -> DataFrame:
    """Build a JSON config `document` for each resolved row returned by `resolve_warehouses`."""
    warehouse_name, region = (
        F.coalesce(column, F.lit("")) for column in ("warehouse_name", "region")
    )

    def catalog_key(suffix: str = "") -> Column:
        return F.concat(F.lit("spark.sql.catalog."), warehouse_name, F.lit(suffix))

    # Settings required by Apache Iceberg for a REST catalog with SigV4-signed requests.
    blocks = F.array(
        _config_block("iceberg-defaults", [("iceberg.enabled", "true")]),
        _config_block(
            "spark-defaults",
            [
                (catalog_key(), "org.apache.iceberg.spark.SparkCatalog"),
                (catalog_key(".catalog-impl"), "org.apache.iceberg.rest.RESTCatalog"),
                (catalog_key(".rest.sigv4-enabled"), "true"),
                (
                    catalog_key(".uri"),
                    F.replace(F.lit(uri_template), F.lit("{region}"), region),
                ),
                (catalog_key(".warehouse"), warehouse_name),
                ("spark.sql.defaultCatalog", warehouse_name),
                (
                    "spark.sql.extensions",
                    "org.apache.iceberg.spark.extensions.IcebergSparkSessionExtensions",
                ),
            ],
        ),
    )
    return lookup_results.filter("resolved").select(
        *REQUEST_KEY, "warehouse_id", F.to_json(blocks).alias("document")
    )


def flatten_config_properties(configs: DataFrame) -> DataFrame:
    """Flatten the result of `build_compute_configs` into one row per property."""
    blocks = configs.withColumn(
        "block", F.explode(F.from_json("document", _CONFIG_SCHEMA))
    )
    return blocks.selectExpr(
        *REQUEST_KEY,
        "warehouse_id",
        "block.Classification AS classification",
        "explode(block.Properties) AS (property, value)",
    )
