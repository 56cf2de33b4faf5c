"""Detect hot keys that are too large for one task, so that operators can split only those keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.session import materialize_with_counts

ROWS_PER_TASK_SETTING = "spark.grantscope.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Caps the size of every hot key broadcast. A key outside this limit accounts for under a
# ten-thousandth of the work, and is processed without splitting.
MAX_HOT_KEYS = 10_000


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a key may have in one task before it is split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, with a broadcast hint, or None if there are none."""
    return _broadcast_if_nonempty(
        select_heaviest_keys(df.groupBy(*keys).count(), keys, "count").drop("count")
    )


def select_skewed_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the join keys that would read or produce too many rows for one task, with `left_rows` and `right_rows`.

    Evaluation is lazy. The result is deterministic and has at most `MAX_HOT_KEYS` rows.
    """
    return select_heaviest_keys(
        count_rows_per_join_key(left, right, keys),
        keys,
        "double(left_rows) * right_rows",
    )


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key from either side with its `left_rows` and `right_rows` counts, both clamped to at least 1."""
    tagged = left.select(*keys, F.lit(True).alias("on_left")).union(
        right.select(*keys, F.lit(False))
    )
    return tagged.groupBy(*keys).agg(
        F.expr("greatest(count_if(on_left), 1) AS left_rows"),
        F.expr("greatest(count_if(NOT on_left), 1) AS right_rows"),
    )


def find_hot_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return `select_skewed_join_keys` with a unique `key_number` and a broadcast hint, or None if it is empty."""
    return _broadcast_if_nonempty(
        select_skewed_join_keys(left, right, keys).withColumn(
            "key_number", F.monotonically_increasing_id()
        )
    )


def select_heaviest_keys(
    key_stats: DataFrame, keys: Sequence[str], weight_expr: str
) -> DataFrame:
    """Return the top `MAX_HOT_KEYS` rows of `key_stats` by `weight_expr`, among those over the per-task limit."""
    hot_keys = key_stats.filter(
        f"{weight_expr} > {get_rows_per_task(key_stats.sparkSession)}"
    )
    return hot_keys.orderBy(F.expr(weight_expr).desc(), *keys).limit(MAX_HOT_KEYS)


def _broadcast_if_nonempty(hot_keys: DataFrame) -> DataFrame | None:
    hot_keys, num_keys = materialize_with_counts(hot_keys, "true")
    return F.broadcast(hot_keys) if num_keys else None
