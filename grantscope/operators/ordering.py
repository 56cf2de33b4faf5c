"""Skew-resistant first-row, top-N and lag operations that avoid sorting a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.operators.joins import null_safe_join, partitions, union_by_name
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize

_NUM_SALTS = 256


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first `count` rows per key by `order`, with a 1-based row number in `place`.

    Spark applies the limit in every task before the shuffle, so each task shuffles at most `count` rows
    per key. That optimization only covers small limits; larger ones get a salted first pass instead.
    """

    def limit_per_group(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return df.withColumn("place", row_number).filter(F.col("place") <= count)

    if count > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, *keys, F.pmod(F.xxhash64(*rows.columns), F.lit(_NUM_SALTS))
        )
    return limit_per_group(rows, *keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order`."""
    return top_n_per_key(rows, keys, order, 1).drop("place")


def assign_ordered_ids(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Return each distinct key with an order-preserving surrogate id `name`, a long that can replace it in shuffles."""
    return materialize(
        rows.select(*keys)
        .distinct()
        .orderBy(*keys)
        .withColumn(name, F.monotonically_increasing_id())
    )


def in_sequence(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    hot: DataFrame | None,
    stretch: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add row number, row count and lag columns per key, in ascending `order`.

    Adds `position` (1-based), `length` (the key's row count) and `previous`, a struct of the
    preceding row's `order` and `carry` columns, which is null for the first row.

    `hot` is the result of `find_hot_keys` for some or all of `keys`. Those keys are split into buckets
    by `stretch`, an expression that must be non-decreasing in `order`. Each bucket is sorted separately,
    and only one summary row per bucket is needed to compute the offsets and lag values between them.
    """
    lag_struct = F.struct(*order, *carry)

    def add_window_columns(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return df.select(
            "*",
            F.row_number().over(window).cast("long").alias("position"),
            F.count("*").over(unbounded_window).alias("length"),
            F.lag(lag_struct).over(window).alias("previous"),
        )

    if hot is None:
        return add_window_columns(rows, keys)

    rows = materialize(rows)
    bucket_keys = [*keys, "_stretch"]
    hot_rows = null_safe_join(rows, hot, hot.columns, "left_semi").withColumn(
        "_stretch", stretch
    )
    bucket_window = Window.partitionBy(*keys).orderBy("_stretch")
    bucket_offsets = (
        hot_rows.groupBy(*bucket_keys)
        .agg(
            F.count("*").alias("size"),
            F.max_by(lag_struct, F.struct(*order)).alias("last"),
        )
        .select(
            *bucket_keys,
            (F.sum("size").over(bucket_window) - F.col("size")).alias("_before"),
            F.sum("size").over(Window.partitionBy(*keys)).alias("_total"),
            F.lag("last").over(bucket_window).alias("_entering"),
        )
    )
    numbered_hot_rows = null_safe_join(
        add_window_columns(hot_rows, bucket_keys), bucket_offsets, bucket_keys
    ).select(
        *rows.columns,
        (F.col("_before") + F.col("position")).alias("position"),
        F.col("_total").alias("length"),
        F.coalesce("previous", "_entering").alias("previous"),
    )
    return add_window_columns(
        null_safe_join(rows, hot, hot.columns, "left_anti"), keys
    ).unionByName(numbered_hot_rows)


def add_row_positions(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `position` and `length` as `in_sequence` does, for an ordering with no natural bucket expression.

    Hot keys are range partitioned by sampling, which keeps the buckets balanced however the values are
    distributed. `rows` is read more than once.
    """
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is not None:
        hot_rows = null_safe_join(rows, hot_keys, keys, "left_semi").repartitionByRange(
            partitions(rows), *keys, *order
        )
        rows = union_by_name(
            hot_rows.withColumn("_range", F.spark_partition_id()),
            null_safe_join(rows, hot_keys, keys, "left_anti"),
        )
    return in_sequence(rows, keys, order, hot=hot_keys, stretch=F.col("_range")).drop(
        "_range", "previous"
    )
