"""Operations on sets that are stored as one row per element and may be far too large to collect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.joins import (
    CELL,
    JoinGrouping,
    fan_out,
    null_safe_join,
    bloom_semi_join,
    union_by_name,
    bloom_anti_join,
)
from grantscope.operators.skew import find_hot_join_keys
from grantscope.session import materialize


def explode_lists(
    df: DataFrame, arrays: Mapping[object, Column | str], label_col: str, value_col: str
) -> DataFrame:
    """Explode several array columns in a single scan. `label_col` holds each array's key in `arrays`."""
    labelled_arrays = [
        F.named_struct(F.lit(label_col), F.lit(key), F.lit("_list"), array_col)
        for key, array_col in arrays.items()
    ]
    return (
        df.select("*", F.inline(F.array(*labelled_arrays)))
        .withColumn(value_col, F.explode("_list"))
        .drop("_list")
    )


def compute_set_fingerprints(
    elements: DataFrame, owner: Sequence[str], item_cols: Sequence[str]
) -> DataFrame:
    """Return each owner's set `size` and a `fingerprint` that only equal sets share.

    `elements` must be distinct. The fingerprint sums a 128-bit hash per element, so sets of any size are
    partially aggregated before the shuffle. Even among a trillion sets, the collision probability is below 1e-14.
    """
    # xxhash64 skips nulls, so hash a null indicator for each column too.
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in item_cols)
    hashed = elements.selectExpr(
        *owner, f"xxhash64(1, {hash_args}) AS one", f"xxhash64(2, {hash_args}) AS two"
    )
    hash_sums = [
        f"sum(shiftright(shiftleft({name}, {shift}), 32))"
        for name in ("one", "two")
        for shift in (0, 32)
    ]
    return hashed.groupBy(*owner).agg(
        F.expr("count(*) AS size"),
        F.expr(f"concat_ws(' ', count(*), {', '.join(hash_sums)}) AS fingerprint"),
    )


def group_equal_sets(
    elements: DataFrame,
    group_cols: Sequence[str],
    owner: str,
    item_cols: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Group owners that have identical sets within `group_cols`. `elements` must be distinct.

    Returns one row per owner, with the set's `size`, the group's minimum owner as `leader` and its owner
    count as `copies`. If `among` is given, only the owners it contains are considered.
    """
    fingerprints = compute_set_fingerprints(elements, [*group_cols, owner], item_cols)
    if among is not None:
        fingerprints = null_safe_join(
            materialize(fingerprints),
            among.select(*group_cols, owner),
            [*group_cols, owner],
            "left_semi",
        )
    fingerprints = materialize(fingerprints)
    fingerprint_keys = [*group_cols, "fingerprint"]
    groups = fingerprints.groupBy(*fingerprint_keys).agg(
        F.min(owner).alias("leader"), F.count("*").alias("copies")
    )
    return null_safe_join(fingerprints, groups, fingerprint_keys).drop("fingerprint")


def compute_union_sizes(
    owners: DataFrame,
    elements: DataFrame,
    on: Sequence[str],
    owner: Sequence[str],
    sizes: Mapping[str, int],
) -> DataFrame:
    """Compute the exact distinct count of elements in the union of each owner's sets.

    `on` identifies a set in both inputs. A row of `elements` represents one element per set bit in `bits`,
    identified by its remaining columns. `sizes` maps each output column to the bitmask it counts.

    Expanding a large set once for each of many owners is expensive, so these hot sets are never expanded.
    Instead, owners are grouped by the hot sets they have (`_core`) and elements by the hot sets containing
    them (`_homes`), and only those groups are joined. The remaining sets are expanded in the cells where
    they are counted. Until then, only owners with a hot set and the elements of their sets are shuffled, so
    a hot set adds no cost for other owners. All columns of `on` except the last must be part of `owner`.
    Both inputs are read more than once and may contain duplicates.
    """
    item_cols = [name for name in elements.columns if name not in (*on, "bits")]

    def count_distinct_bits(
        pairs: DataFrame,
        group_cols: Sequence[str],
        element_cols: Sequence[str],
        weight: str = "1",
    ) -> DataFrame:
        merged_bits = pairs.groupBy(*group_cols, *element_cols).agg(
            F.bit_or("bits").alias("bits")
        )
        counts = (
            F.expr(f"bit_count(bits & {mask}) * {weight} AS {name}")
            for name, mask in sizes.items()
        )
        return merged_bits.select(*group_cols, *counts)

    def sum_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return counts.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in sizes)
        )

    hot_keys = find_hot_join_keys(owners, elements, on)
    grouping = JoinGrouping(item_cols, owner)
    if hot_keys is None:
        return sum_counts(
            count_distinct_bits(
                fan_out(elements, owners, on, grouping), owner, [CELL, *item_cols]
            ),
            owner,
        )

    def collect_hot_sets(
        df: DataFrame, group_cols: Sequence[str], value: Column, output_col: str
    ) -> DataFrame:
        """Collect each group's hot sets into a sorted array, whose size is bounded by the number of hot keys."""
        return materialize(
            null_safe_join(df, hot_keys, on)
            .groupBy(*group_cols)
            .agg(F.sort_array(F.collect_set(value)).alias(output_col))
        )

    owner_hot_sets = collect_hot_sets(owners, owner, F.col("key_number"), "_core")
    element_hot_sets = collect_hot_sets(
        elements, item_cols, F.struct("key_number", "bits"), "_homes"
    )
    group_pairs = fan_out(
        owner_hot_sets.select("_core")
        .distinct()
        .selectExpr("*", "explode(_core) AS key_number"),
        element_hot_sets.groupBy("_homes").count().selectExpr("*", "inline(_homes)"),
        ["key_number"],
    )
    hot_union_sizes = sum_counts(
        count_distinct_bits(
            group_pairs, ["_core"], ["_homes", "count"], weight="count"
        ),
        ["_core"],
    )

    counted_bits_expr = """aggregate(
        filter(_homes, home -> array_contains(_core, home.key_number)), 0L, (mask, home) -> mask | home.bits)"""
    cold_sets, cold_elements = (
        null_safe_join(df, hot_keys, on, "left_anti") for df in (owners, elements)
    )
    enriched_sets = materialize(
        null_safe_join(
            bloom_semi_join(cold_sets, owner_hot_sets, owner),
            owner_hot_sets,
            owner,
            "left",
        )
    )
    hot_owner_cold_sets = enriched_sets.filter("_core IS NOT NULL")
    enriched_elements = materialize(
        null_safe_join(
            bloom_semi_join(cold_elements, hot_owner_cold_sets, on),
            element_hot_sets,
            item_cols,
            "left",
        )
    )
    cold_sets = union_by_name(
        enriched_sets, bloom_anti_join(cold_sets, owner_hot_sets, owner)
    )
    cold_elements = union_by_name(
        enriched_elements, bloom_anti_join(cold_elements, hot_owner_cold_sets, on)
    )
    expanded = fan_out(cold_elements, cold_sets, on, grouping)
    uncounted = expanded.withColumn(
        "bits", F.expr(f"bits & ~coalesce({counted_bits_expr}, 0)")
    )
    return sum_counts(
        union_by_name(
            null_safe_join(owner_hot_sets, hot_union_sizes, ["_core"]),
            count_distinct_bits(uncounted, owner, [CELL, *item_cols]),
        ),
        owner,
    )
