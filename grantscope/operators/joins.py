"""Skew-resistant equi-joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.operators.skew import (
    DEFAULT_ROWS_PER_TASK,
    select_heaviest_keys,
    select_skewed_join_keys,
    count_rows_per_join_key,
    get_rows_per_task,
)
from grantscope.session import materialize, materialize_with_metrics

# Rows with the same value in this column share a partition, so grouping on it needs no shuffle.
CELL = "_cell"

FILTER_WORDS_SETTING = "spark.grantscope.filterWords"
# Caps the size of a broadcast Bloom filter at this many rows of two longs each.
DEFAULT_FILTER_WORDS = 2**21

_FILTER_BITS_PER_KEY = 4
_CELLS_PER_TASK = 4
# A lane (grid row) holds at most this many tasks' worth of left rows, since one right group may match them all.
_TASKS_PER_LANE = 8


class JoinGrouping(NamedTuple):
    """The columns of each side that a join's output will be grouped by, and the rows per pair at that point."""

    left: Sequence[str]
    right: Sequence[str]
    growth: int = 1


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the left side's key columns.

    Use this for lookups and for semi and anti joins. Adaptive query execution (AQE) splits a skewed
    partition only if both sides come directly from a shuffle, which is not true of a side just grouped
    on the same keys. Null-safe keys force a new shuffle, so skew handling applies in that case too.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`."""
    return null_safe_join(df, other_df.select(*keys).distinct(), keys, "left_semi")


def bloom_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `other_df`, plus some false positives, without shuffling `df`.

    Uses a blocked Bloom filter (Putze et al., 2007), built and broadcast within the query plan. Keys are
    compared as strings. Each key sets a few bits of one word, and only nonzero words are broadcast. The
    false positive rate is under 1% at four keys per word and about a sixth at sixteen. A saturated filter
    prunes nothing, but never drops a match.
    """
    return _apply_bloom_filter(df, other_df, keys, "inner").drop("_bits")


def flag_bloom_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` that is true for the rows `bloom_semi_join` keeps, without shuffling `df`."""
    return (
        _apply_bloom_filter(df, other_df, keys, "left")
        .withColumn(name, F.isnotnull("_bits"))
        .drop("_bits")
    )


def bloom_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that `bloom_semi_join` drops, without shuffling `df`."""
    return _apply_bloom_filter(df, other_df, keys, "left_anti")


def _apply_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    num_words = int(
        df.sparkSession.conf.get(FILTER_WORDS_SETTING, str(DEFAULT_FILTER_WORDS))
    )
    hash_expr = f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)}) AS _hash"
    word_index = f"(_hash >>> {6 * _FILTER_BITS_PER_KEY}) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int((_hash >> {6 * i}) & 63))"
        for i in range(_FILTER_BITS_PER_KEY)
    )
    bitmap = (
        other_df.selectExpr(hash_expr)
        .groupBy(F.expr(f"{word_index} AS _word"))
        .agg(F.expr(f"bit_or({bitmask}) AS _bits"))
    )
    might_contain = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return (
        df.selectExpr("*", hash_expr)
        .join(F.broadcast(bitmap), might_contain, how)
        .drop("_hash", "_word")
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`."""
    return null_safe_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def copartitioned_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join two large tables with wide, mostly unique keys by colocating both on the first key."""
    combined = materialize(
        union_by_name(df, other_df.select(*keys, F.lit(True).alias("_other")))
    )
    has_match = F.max("_other").over(Window.partitionBy(CELL, *keys))
    return (
        colocate_by_key(combined, keys[:1], keys)
        .withColumn("_found", has_match)
        .filter("_found IS NULL")
        .select(*df.columns)
    )


def sparse_left_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Null-safe left join for when few rows match. Shuffles only possible matches, but rereads the inputs."""
    return union_by_name(
        bloom_anti_join(df, other_df, keys),
        null_safe_join(bloom_semi_join(df, other_df, keys), other_df, keys, "left"),
    )


def sparse_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join for when few rows match. Uses a left join, as Spark pushes an anti join below the Bloom filter."""
    distinct_keys = other_df.select(*keys, F.lit(True).alias("_found")).distinct()
    return (
        sparse_left_join(df, distinct_keys, keys)
        .filter("_found IS NULL")
        .drop("_found")
    )


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column `name` that indicates whether the row's key exists in `other_df`."""
    distinct_keys = other_df.select(*keys, F.lit(True).alias(name)).distinct()
    return null_safe_join(df, distinct_keys, keys, "left").withColumn(
        name, F.isnotnull(name)
    )


def fan_out(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    grouping: JoinGrouping | None = None,
) -> DataFrame:
    """Run a skew-resistant many-to-many inner join. Null keys never match.

    AQE detects skew from a join's input size, so it misses keys whose output is huge. Such keys are
    salted over a grid: each left row is replicated across one row of cells and each right row across one
    column, so every pair is produced in exactly one cell. Identical rows hash to the same cells, so
    deduplicate first. Evaluation is lazy: the query plan counts the keys, and so reads both inputs twice.

    With a `grouping`, the keys are counted eagerly, and the result is the distinct pairs with their `CELL`.
    Within all `keys` but the last, each group's pairs are produced in one cell and need no further shuffle.
    """
    if grouping is not None:
        return _join_in_cells(
            left.dropna(subset=list(keys)),
            right.dropna(subset=list(keys)),
            keys,
            grouping,
        )
    num_tasks = (
        f"ceil(double(left_rows) * right_rows / {get_rows_per_task(left.sparkSession)})"
    )
    # Cells are hash partitioned, so several small cells per task balance better than a single large one.
    num_cells = f"least({num_tasks}, {partitions(left)}) * {_CELLS_PER_TASK}"
    # Square cells minimize row replication.
    height = f"least(ceil(sqrt({num_cells} * left_rows / right_rows)), {num_cells})"
    grid = select_skewed_join_keys(left, right, keys).selectExpr(
        *keys, f"{height} _height", f"ceil({num_cells} / {height}) _width"
    )

    def add_grid_salt(
        df: DataFrame, hash_dim: str, replica_dim: str, cell_expr: str
    ) -> DataFrame:
        columns = [f"`{name}`" for name in df.columns]
        salt_expr = (
            f"coalesce(pmod(xxhash64({', '.join(columns)}), {hash_dim}), 0) AS _own"
        )
        replica_expr = f"explode(if({replica_dim} IS NULL, array(0L), sequence(0L, {replica_dim} - 1))) AS _other"
        with_grid = df.join(F.broadcast(grid), list(keys), "left")
        return with_grid.selectExpr(*columns, salt_expr, replica_expr).selectExpr(
            *columns, f"{cell_expr} AS _cell"
        )

    salted_left = add_grid_salt(
        left, "_height", "_width", "shiftleft(_own, 32) | _other"
    )
    salted_right = add_grid_salt(
        right, "_width", "_height", "shiftleft(_other, 32) | _own"
    )
    return repartitioned_join(salted_left, salted_right, [*keys, "_cell"]).drop("_cell")


def _join_in_cells(
    left: DataFrame, right: DataFrame, keys: Sequence[str], grouping: JoinGrouping
) -> DataFrame:
    """Shuffle both sides to their groups' cells, then join locally within each cell.

    All keys but the last identify a scope, such as an organization. A scope that fits in one task is one cell.
    A larger scope is a grid, with left groups hashed to lanes (grid rows) and right groups to columns. A row is
    replicated only to the cells where its key has a match, so replicas never outnumber pairs. The grid also
    bounds the size of the two arrays collected per key and cell.
    """
    rows_per_task = get_rows_per_task(left.sparkSession)
    scope_expr = f"{_hash(keys[:-1])} AS _scope"
    scope_stats = count_rows_per_join_key(left, right, keys).groupBy(F.expr(scope_expr))
    scope_stats = scope_stats.agg(
        F.expr(f"sum(double(left_rows) * right_rows) * {grouping.growth} AS work"),
        F.expr(
            f"ceil(greatest(max(left_rows), sum(left_rows) / {_TASKS_PER_LANE}) / {rows_per_task}) AS _lanes"
        ),
    )
    scope_stats, total_rows, max_scope_rows, max_lanes = materialize_with_metrics(
        scope_stats, "sum(work)", "max(work)", "max(_lanes)"
    )

    def pack_payload(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            "*", F.expr(scope_expr), F.struct(*df.drop(*keys).columns).alias(name)
        )

    def replicate_to_matching_cells(
        df: DataFrame, other_df: DataFrame, index_col: str, count_col: str
    ) -> DataFrame:
        is_split = F.expr(f"coalesce({count_col}, 1) > 1")
        target_cells = other_df.filter(is_split).select(*keys, index_col).distinct()
        return union_by_name(
            df.filter(~is_split), fan_out(df.filter(is_split), target_cells, keys)
        )

    left, right = pack_payload(left, "_left"), pack_payload(right, "_right")
    combined = union_by_name(left, right)
    cell_expr = "_scope"
    if max_scope_rows > rows_per_task:
        num_columns_expr = f"ceil(work / {rows_per_task} / _lanes) AS _columns"
        grid = F.broadcast(
            select_heaviest_keys(scope_stats, ["_scope"], "work").selectExpr(
                "_scope", "_lanes", num_columns_expr
            )
        )
        left, right = (df.join(grid, "_scope", "left") for df in (left, right))
        left = left.selectExpr(
            *keys,
            *grid.columns,
            "_left",
            f"pmod({_hash(grouping.left)}, _lanes) AS _lane",
        )
        right = right.selectExpr(
            *keys,
            *grid.columns,
            "_right",
            f"pmod({_hash(grouping.right)}, _columns) AS _column",
        )
        replicated_right = (
            replicate_to_matching_cells(right, left, "_lane", "_lanes")
            if max_lanes > 1
            else right
        )
        combined = union_by_name(
            replicate_to_matching_cells(left, right, "_column", "_columns"),
            replicated_right,
        )
        cell_expr = (
            "_scope ^ shiftleft(coalesce(_lane, 0L), 32) ^ coalesce(_column, 0L)"
        )
    partitioned = _repartition_by_cell(
        combined.selectExpr(f"{cell_expr} AS {CELL}", *keys, "_left", "_right"),
        total_rows,
    )
    cogrouped = partitioned.groupBy(CELL, *keys).agg(
        *(F.collect_set(name).alias(name) for name in ("_left", "_right"))
    )
    return (
        cogrouped.selectExpr("*", "inline(_left)")
        .selectExpr("*", "inline(_right)")
        .drop("_left", "_right")
    )


def repartitioned_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join across all shuffle partitions, which AQE would coalesce for a small input even if the output is large."""
    return (
        repartition_by_keys(left, *keys)
        .hint("merge")
        .join(repartition_by_keys(right, *keys), list(keys))
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Hash partition rows across all shuffle partitions. Use before a step that multiplies the row count."""
    return df.repartition(partitions(df), *keys)


def colocate_by_key(
    df: DataFrame, keys: Sequence[str], split_keys: Sequence[str] = ()
) -> DataFrame:
    """Shuffle each key's rows into one `CELL`, using enough partitions to keep every task small.

    A hot key is split across several cells, and only its rows with equal `split_keys` stay colocated.
    Colocated rows share many ids, so this shuffle compresses far better than one on the full key, and
    no hash table is built before it. `df` is counted eagerly, so it is read twice.
    """
    df, rows_per_task = df.withColumn(CELL, F.expr(_hash(keys))), get_rows_per_task(
        df.sparkSession
    )
    cell_counts, total_rows, max_cell_rows = materialize_with_metrics(
        df.groupBy(CELL).count(), "sum(count)", "max(count)"
    )
    if max_cell_rows > rows_per_task:
        split_counts = select_heaviest_keys(cell_counts, [CELL], "count").selectExpr(
            CELL, f"ceil(count / {rows_per_task}) AS _parts"
        )
        salted_cell = F.expr(f"{CELL} ^ coalesce(pmod({_hash(split_keys)}, _parts), 0)")
        df = (
            df.join(F.broadcast(split_counts), CELL, "left")
            .withColumn(CELL, salted_cell)
            .select(*df.columns)
        )
    return _repartition_by_cell(df, total_rows)


def _hash(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *(f'`{name}`' for name in columns)])})"


def _repartition_by_cell(df: DataFrame, estimated_rows: int) -> DataFrame:
    rows_per_task = max(get_rows_per_task(df.sparkSession), DEFAULT_ROWS_PER_TASK)
    return df.repartition(
        max(partitions(df), estimated_rows // rows_per_task + 1), CELL
    )


def partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured in the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
