"""Operators for temporal tables, whose rows are valid over [`since`, `until`) in microseconds since the Unix epoch.

Cost scales with the number of changes. No point-in-time snapshots are built.
"""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.operators.joins import JoinGrouping, fan_out, union_by_name
from grantscope.session import materialize_with_counts

PERIOD_COLUMNS = ("since", "until")
# Sentinel values for an unbounded start and an unbounded end.
EARLIEST, LATEST = -(2**63), 2**63 - 1


def period_as_timestamps() -> list[Column]:
    """Return the period as `valid_from` and `valid_to` timestamp columns, with null for an unbounded end."""
    return [
        F.timestamp_micros(F.nullif("since", F.lit(EARLIEST))).alias("valid_from"),
        F.timestamp_micros(F.nullif("until", F.lit(LATEST))).alias("valid_to"),
    ]


def filter_always_valid(df: DataFrame) -> DataFrame:
    """Return the rows that are valid at all times, without the period columns."""
    return df.filter((F.col("since") == EARLIEST) & (F.col("until") == LATEST)).drop(
        *PERIOD_COLUMNS
    )


def merge_periods(df: DataFrame, flag_col: str | None = None) -> DataFrame:
    """Merge overlapping or adjacent periods of otherwise identical rows, dropping empty periods.

    The boolean column `flag_col` is not part of the grouping key. It is true while any of the merged rows
    has it set, and a period is split where it changes. Start and end events are summed before the shuffle,
    where those of adjacent periods cancel out, so only actual change points are sorted.
    """
    key_cols = [name for name in df.columns if name not in (*PERIOD_COLUMNS, flag_col)]
    deltas = df.selectExpr(
        *key_cols,
        f"{flag_col or 'false'} AS _flag",
        "stack(2, since, 1, until, -1) AS (since, _step)",
    )
    deltas = deltas.groupBy(*key_cols, "since").agg(
        F.expr("sum(_step) AS _all"), F.expr("sum(if(_flag, _step, 0)) AS _set")
    )
    window = Window.partitionBy(*key_cols).orderBy("since")
    level = F.sign(F.sum("_all").over(window)) + F.sign(F.sum("_set").over(window))
    levels = deltas.filter("_all != 0 OR _set != 0").withColumn("_level", level)
    change_points = levels.withColumn(
        "_before", F.lag("_level", default=0).over(window)
    ).filter("_level != _before")
    periods = change_points.withColumn("until", F.lead("since").over(window)).filter(
        "_level > 0"
    )
    return periods.withColumn(flag_col or "_flag", F.expr("_level = 2")).select(
        *df.columns
    )


def temporal_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grouping: JoinGrouping | None = None,
) -> DataFrame:
    """Join with `fan_out`, returning the pairs whose periods overlap, with the intersection as their period."""
    pairs = fan_out(
        left,
        right.withColumnsRenamed({"since": "_since", "until": "_until"}),
        keys,
        grouping,
    )
    intersection = {
        "since": F.greatest("since", "_since"),
        "until": F.least("until", "_until"),
    }
    return (
        pairs.withColumns(intersection).filter("since < until").drop("_since", "_until")
    )


def compute_temporal_reachability(edges: DataFrame) -> DataFrame:
    """Return the periods in which each `source` reaches each other `target` over simultaneously valid edges.

    `edges` is a graph as in `grantscope.operators.graph`, with period columns. A pair's periods never overlap
    in the result, but may be adjacent. Each iteration doubles the path length and extends only the new paths.
    """
    group_cols = edges.drop("source", "target", *PERIOD_COLUMNS).columns
    new_paths = merge_periods(edges.filter("source != target"))
    path_batches = []
    for iteration in count():
        new_paths, num_new_paths = materialize_with_counts(
            new_paths, "true", number=iteration
        )
        path_batches.append(new_paths)
        paths = union_by_name(*path_batches)
        if not num_new_paths:
            return paths
        next_hops = paths.selectExpr(
            *group_cols, "source AS target", "target AS beyond", *PERIOD_COLUMNS
        )
        extended_paths = temporal_join(
            new_paths, next_hops, [*group_cols, "target"]
        ).filter("source != beyond")
        extended_paths = extended_paths.selectExpr(
            *group_cols, "source", "beyond AS target", *PERIOD_COLUMNS, "false AS known"
        )
        merged = merge_periods(
            union_by_name(paths.selectExpr("*", "true AS known"), extended_paths),
            "known",
        )
        new_paths = merged.filter("NOT known").drop("known")
