"""Exact similarity joins. Signatures generate a small candidate set with no false negatives, which is then verified."""

from collections.abc import Sequence
from itertools import combinations, pairwise, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.operators.joins import (
    fan_out,
    null_safe_join,
    bloom_semi_join,
    repartition_by_keys,
    union_by_name,
)
from grantscope.operators.ordering import in_sequence
from grantscope.operators.sets import group_equal_sets
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize

MAX_EDITS = 2

_NUM_SEGMENTS = 8
_ROUNDING_TOLERANCE = 1e-9

_SEGMENT_PAIRS = list(combinations(range(_NUM_SEGMENTS), 2))
_EDIT_OFFSETS = range(-MAX_EDITS, MAX_EDITS + 1)
# Every (offset of the middle substring, change in length) that edits can produce in a probe.
_SHIFTS = [
    (first_offset, first_offset + second_offset)
    for first_offset, second_offset in product(_EDIT_OFFSETS, _EDIT_OFFSETS)
    if abs(first_offset) + abs(second_offset) <= MAX_EDITS
]


def find_similar_sets(
    elements: DataFrame,
    group_cols: Sequence[str],
    owner: str,
    item_cols: Sequence[str],
    threshold: float,
    among: DataFrame | None = None,
) -> DataFrame:
    """Find all pairs of owners within `group_cols` whose sets have a Jaccard similarity of at least `threshold`.

    `elements` must be distinct. Returns `group_cols`, `owner_a`, `owner_b`, `shared` and `similarity`, with
    `owner_a` < `owner_b`. Identical sets are deduplicated for the comparison and expanded again in the
    result. If `among` is given, only the owners it contains are considered.

    Spark estimates the size of `elements` from its compressed files and would broadcast all of it,
    so every join on it has a sort-merge hint.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    elements = materialize(
        elements.select(*group_cols, F.col(owner).alias("a"), *item_cols)
    )
    among = (
        None if among is None else among.select(*group_cols, F.col(owner).alias("a"))
    )
    owners = materialize(
        group_equal_sets(elements, group_cols, "a", item_cols, among).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    representatives = owners.filter("a = leader")

    # Candidate generation shuffles two longs per element instead of the original columns.
    tokens = elements.select(
        *group_cols, "a", F.xxhash64(*group_cols, *item_cols).alias("token")
    ).hint("merge")
    tokens = materialize(
        null_safe_join(tokens, representatives, [*group_cols, "a"]).selectExpr(
            "id AS a", "token"
        )
    )
    candidates = _find_prefix_candidates(tokens, threshold).withColumnsRenamed(
        {"a": "id_a", "b": "id_b"}
    )
    candidates = null_safe_join(
        candidates.hint("merge"),
        representatives.selectExpr(*group_cols, "a", "id AS id_a"),
        ["id_a"],
    )
    candidates = null_safe_join(
        candidates.hint("merge"),
        representatives.selectExpr(*group_cols, "a AS b", "id AS id_b"),
        [*group_cols, "id_b"],
    )
    candidates = materialize(candidates.drop("id_a", "id_b"))

    def get_candidate_elements(side: str) -> DataFrame:
        return bloom_semi_join(
            elements.withColumnRenamed("a", side), candidates, [*group_cols, side]
        ).hint("merge")

    verified_pairs = (
        null_safe_join(
            null_safe_join(candidates, get_candidate_elements("a"), [*group_cols, "a"]),
            get_candidate_elements("b"),
            [*group_cols, "b", *item_cols],
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .selectExpr(
            *group_cols,
            "a",
            "b",
            "shared",
            "shared / (size_a + size_b - shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )
    identical_pairs = representatives.filter("copies > 1").selectExpr(
        *group_cols, "a", "a AS b", "size AS shared", "1D AS similarity"
    )

    def get_group_members(side: str) -> DataFrame:
        return owners.selectExpr(*group_cols, f"leader AS {side}", f"a AS copy_{side}")

    pairs = fan_out(
        materialize(
            null_safe_join(
                verified_pairs.union(identical_pairs),
                get_group_members("a"),
                [*group_cols, "a"],
            )
        ),
        get_group_members("b"),
        [*group_cols, "b"],
    )
    return pairs.filter("a != b OR copy_a < copy_b").selectExpr(
        *group_cols,
        "least(copy_a, copy_b) AS owner_a",
        "greatest(copy_a, copy_b) AS owner_b",
        "shared",
        "similarity",
    )


def _find_prefix_candidates(tokens: DataFrame, threshold: float) -> DataFrame:
    """Generate candidate pairs by prefix and positional filtering (Xiao et al., WWW 2008), with the smaller set as `a`.

    With tokens sorted by ascending frequency, similar sets must share a token in their prefixes, and both
    must have enough tokens remaining from that position to reach the overlap required by the threshold.
    """
    tokens, large_sets = tokens.hint("merge"), find_hot_keys(tokens, ["a"])
    tokens = null_safe_join(
        tokens, tokens.groupBy("token").agg(F.count("*").alias("frequency")), ["token"]
    )
    bucket = F.expr("struct(frequency, shiftright(token, 52))")
    ranked = in_sequence(
        tokens, ["a"], ["frequency", "token"], hot=large_sets, stretch=bucket
    )
    ranked = ranked.filter("frequency > 1")
    ranked = ranked.selectExpr(
        "token", "a", "length AS size_a", "length - position + 1 AS left_a"
    )

    min_similarity = threshold - _ROUNDING_TOLERANCE
    prefixes = materialize(
        ranked.filter(F.col("left_a") >= F.col("size_a") * min_similarity)
    )
    index_prefixes = prefixes.filter(
        F.col("left_a") >= F.col("size_a") * (2 * min_similarity / (1 + min_similarity))
    )
    probe_prefixes = prefixes.withColumnsRenamed(
        {"a": "b", "size_a": "size_b", "left_a": "left_b"}
    )
    return (
        fan_out(index_prefixes, probe_prefixes, ["token"])
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(
            F.least("left_a", "left_b")
            >= F.expr("size_a + size_b") * (min_similarity / (1 + min_similarity))
        )
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )


def find_similar_texts(
    probes: DataFrame, entries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Find all (`probe`, `entry`) pairs within `group_cols` with a Levenshtein `distance` of at most two."""
    pairs = generate_text_candidates(probes, entries, group_cols).withColumn(
        "distance", F.levenshtein("probe", "entry", MAX_EDITS)
    )
    return pairs.filter("distance >= 0").distinct()


def generate_text_candidates(
    probes: DataFrame, entries: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Generate a superset of the (`probe`, `entry`) pairs within edit distance two. May contain duplicates.

    Each entry is split into segments. Two edits affect at most two segments, so the three substrings around
    them appear unchanged in the probe: a prefix, a suffix and a slightly shifted middle. A signature hashes
    all three. Many texts can still share a signature, such as addresses with the same long domain. Where
    joining those would cost more, their signatures are refined using the excluded segments in `rest`.

    Signatures are counted without their texts. A text is shuffled only for the few signatures that a Bloom
    filter finds on both sides.
    """
    join_keys = [*group_cols, "signature"]
    texts = union_by_name(
        probes.selectExpr(*group_cols, "probe AS text", "true AS is_probe"),
        entries.selectExpr(*group_cols, "entry AS text", "false AS is_probe"),
    )
    initial_columns = {
        "rest": F.col("text"),
        "signature": F.xxhash64(F.lit(0), *group_cols),
    }
    texts = materialize(texts.distinct()).withColumns(initial_columns)
    resolved_batches = []
    is_expensive = f"double(probes) * entries > {len(_SEGMENT_PAIRS)} * ({len(_SHIFTS)} * probes + entries)"
    while not resolved_batches or not texts.isEmpty():
        signatures = union_by_name(
            _compute_segment_signatures(texts.filter("is_probe"), _SHIFTS),
            _compute_segment_signatures(texts.filter("NOT is_probe"), [(0, 0)]),
        )
        signature_stats = signatures.groupBy("signature").agg(
            F.expr("count_if(is_probe) AS probes"),
            F.expr("count_if(NOT is_probe) AS entries"),
            F.expr("max(if(is_probe, 0, length(rest))) AS left_out"),
        )
        shared_signatures = signature_stats.filter("probes > 0 AND entries > 0")
        shared_signatures = materialize(
            shared_signatures.selectExpr(
                "signature", f"{is_expensive} AND left_out > {MAX_EDITS} AS heavy"
            )
        )
        prefiltered = bloom_semi_join(
            signatures, shared_signatures, ["signature"]
        ).hint("merge")
        matched = materialize(
            null_safe_join(prefiltered, shared_signatures, ["signature"]).distinct()
        )
        resolved_batches.append(matched.filter("NOT heavy"))
        texts = matched.filter("heavy").drop("heavy")
    probe_signatures = (
        union_by_name(*resolved_batches)
        .filter("is_probe")
        .selectExpr(*join_keys, "text AS probe")
    )
    entry_signatures = (
        union_by_name(*resolved_batches)
        .filter("NOT is_probe")
        .selectExpr(*join_keys, "text AS entry")
    )
    return fan_out(probe_signatures, entry_signatures, join_keys).drop("signature")


def _inline_constants(
    column_names: Sequence[str], rows: Sequence[tuple[int, ...]]
) -> Column:
    return F.expr(f"inline(array({', '.join(f'struct{row}' for row in rows)}))").alias(
        *column_names
    )


def _compute_segment_signatures(
    texts: DataFrame, shifts: Sequence[tuple[int, int]]
) -> DataFrame:
    """For each shift and segment pair, keep those two segments in `rest` and hash the others into `signature`."""

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * entry_length DIV {_NUM_SEGMENTS})"

    boundaries = [
        "0",
        segment_start("first"),
        f"({segment_start('first + 1')} + shift)",
        f"({segment_start('second')} + shift)",
        f"({segment_start('second + 1')} + growth)",
        "(entry_length + growth)",
    ]
    prefix, first_segment, middle, second_segment, suffix = (
        f"substr(rest, {start} + 1, {end} - {start})"
        for start, end in pairwise(boundaries)
    )
    variants = repartition_by_keys(texts, "text").select(
        "*", _inline_constants(("shift", "growth"), shifts)
    )
    variants = variants.withColumn(
        "entry_length", F.expr("length(rest) - growth")
    ).filter("entry_length >= 0")
    signature_columns = {
        "signature": F.expr(
            f"xxhash64(signature, entry_length, first, second, {prefix}, {middle}, {suffix})"
        ),
        "rest": F.expr(f"concat({first_segment}, {second_segment})"),
    }
    with_segment_pairs = variants.select(
        "*", _inline_constants(("first", "second"), _SEGMENT_PAIRS)
    )
    return with_segment_pairs.withColumns(signature_columns).select(*texts.columns)
