"""Snapshots of the observed catalog, partitioned for efficient single-organization reads."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantscope.model import ORG
from grantscope.operators.joins import union_by_name
from grantscope.sources.schemas import enforce_schema, get_table_schema
from grantscope.sources.versions import WriteLayout, Version

DEFAULT_SHARDS = 8

# Deployed policies belong to the cloud account, not to the catalog.
_EXCLUDED_COLUMNS = ("access_policy", "trust_policy")


def get_snapshot_schema(table_name: str) -> StructType:
    """Return an observed table's schema without the columns excluded from snapshots."""
    return StructType(
        [
            field
            for field in get_table_schema(table_name)
            if field.name not in _EXCLUDED_COLUMNS
        ]
    )


def _compute_shard(organization: Column | str, num_shards: int) -> Column:
    return F.pmod(F.hash(organization), F.lit(num_shards))


def write_snapshot(
    version: Version, tables: Mapping[str, DataFrame], num_shards: int = DEFAULT_SHARDS
) -> None:
    """Write observed tables with their snapshot schemas, raising `SchemaError` if a column is missing.

    Partitioning by organization would create millions of small files. Instead, organizations are hashed into
    `num_shards` partitions and sorted within each file, so readers can prune the other partitions and skip most
    row groups. Rebalancing splits the shard of a very large organization across many tasks.
    """

    def build_layout(name: str) -> WriteLayout:
        df = enforce_schema(tables[name], get_snapshot_schema(name), name).withColumn(
            "shard", _compute_shard(ORG, num_shards)
        )
        return WriteLayout(
            df.hint("rebalance", "shard").sortWithinPartitions("shard", ORG), ["shard"]
        )

    version.notes.setdefault("shards", num_shards)
    version.write(**{name: build_layout(name) for name in tables})


def read_snapshot(
    version: Version, table_name: str, organization_id: str | None = None
) -> DataFrame:
    """Read a snapshot table, optionally filtered to one organization."""
    df = version.read(table_name)
    if organization_id is not None:
        shard = _compute_shard(F.lit(organization_id), version.notes["shards"])
        df = df.filter((F.col("shard") == shard) & (F.col(ORG) == organization_id))
    return enforce_schema(df, get_snapshot_schema(table_name), table_name)


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and top-level null values per organization and table."""

    def count_nulls_per_row(name: str, df: DataFrame) -> DataFrame:
        null_count = F.expr(
            " + ".join(f"int(`{column}` IS NULL)" for column in df.columns)
        )
        return df.select(
            ORG, F.lit(name).alias("table_name"), null_count.alias("nulls")
        )

    null_counts = union_by_name(
        *(count_nulls_per_row(name, df) for name, df in tables.items())
    )
    return null_counts.groupBy(ORG, "table_name").agg(
        F.count("*").alias("row_count"), F.sum("nulls").alias("null_values")
    )
