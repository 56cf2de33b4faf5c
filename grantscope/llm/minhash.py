"""Cluster near-duplicate documents with MinHash (Broder, 1997), LSH banding, signature filtering and exact verification.

A document's shingle set contains the 64-bit hashes of its distinct n-grams of `shingle_words` words, after
ASCII lowercasing. A shorter text is a single shingle. Two documents share an edge if the Jaccard similarity
of their sets is at least `threshold`, and clusters are the connected components of that graph.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    WordRollingHash,
    to_list_array,
    sizes_to_bounds,
    select_id_and_text,
    map_slices,
    mix64,
    enumerate_runs,
)
from grantscope.llm.joins import BloomFilter, join_groups
from grantscope.llm.stars import find_connected_components
from grantscope.operators.joins import fan_out, null_safe_join
from grantscope.session import materialize_table

# Bits of each MinHash value used to compare signatures. Fewer bits only add false positives.
_SIGNATURE_BITS = 4
_SLICE_SIZE = 2**20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity and recall settings for near-duplicate detection.

    The LSH bands and the signature filter are each sized so that the false negative rate for a pair
    exactly at the threshold is below `miss_rate`. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 256
    miss_rate: float = 1e-5
    seed: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.hashes % 64 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be positive, hashes a multiple of 64, and threshold in (0, 1]"
            )
        if not self.band_rows:
            raise ValueError("this threshold and miss_rate need more hashes")

    @property
    def band_rows(self) -> int:
        """Rows per LSH band: the largest number that satisfies `miss_rate`, to minimize false positives."""
        widths = range(self.hashes, 0, -1)
        return next(
            (
                n
                for n in widths
                if (1 - self.threshold**n) ** (self.hashes // n) <= self.miss_rate
            ),
            0,
        )

    @property
    def max_mismatches(self) -> int:
        """Maximum number of MinHash values in which a pair may differ and still go on to exact verification."""
        n = self.hashes
        p = 1 - Fraction(str(self.threshold))
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, probability in enumerate(cdf) if 1 - probability <= self.miss_rate
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array and its offsets."""
        hasher = WordRollingHash(pc.ascii_lower(texts))
        width = np.minimum(hasher.sizes, self.shingle_words)
        sizes = np.where(width > 0, hasher.sizes - width + 1, 0)
        text_idx, position = enumerate_runs(sizes)
        hashes = hasher.hashes(text_idx, position, width[text_idx])
        bounds = sizes_to_bounds(sizes)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = (position == 0) | (hashes != np.roll(hashes, 1))
        return hashes[is_first], sizes_to_bounds(is_first)[bounds]

    def minima(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return each set's MinHash values, one per multiply-add hash function. Empty sets get zeros."""
        multipliers, addends = np.random.default_rng(self.seed).integers(
            2**32, size=(2, self.hashes), dtype=np.uint32
        )
        keys = (shingles >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(bounds))
        hashed = np.empty_like(keys)
        minhashes = np.zeros((len(bounds) - 1, self.hashes), np.uint64)
        for i in range(self.hashes):
            np.multiply(keys, multipliers[i] | 1, out=hashed)
            hashed += addends[i]
            minhashes[non_empty, i] = np.minimum.reduceat(hashed, bounds[non_empty])
        return minhashes


def _compute_sketches(docs: DataFrame, method: MinHashConfig) -> DataFrame:
    """Compute each row's shingle count, 128-bit set `fingerprint`, LSH bucket per band and bit-plane `signature`."""
    band_rows = method.band_rows
    num_bands = method.hashes // method.band_rows

    def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
        return to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    def sketch_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, bounds = method.shingles(batch["text"])
        minhashes = mix64(
            mix64(
                method.minima(shingles, bounds) << 32
                | np.arange(method.hashes, dtype=np.uint64)
            )
        )
        bit_planes = np.hstack(
            [
                np.packbits((minhashes >> bit & 1) == 1, axis=1)
                for bit in range(_SIGNATURE_BITS)
            ]
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(bounds),
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(bounds.tolist())
            ],
            "buckets": matrix_to_list_array(
                minhashes[:, : num_bands * band_rows]
                .reshape(-1, num_bands, band_rows)
                .sum(axis=2)
                .view(np.int64)
            ),
            "signature": matrix_to_list_array(bit_planes.view(np.int64)),
        }
        yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>, signature array<long>"
    return map_slices(docs, sketch_batch, schema, size=_SLICE_SIZE)


def _compute_shingle_sets(
    docs: DataFrame, wanted: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Compute `shingles` for the `wanted` nodes. The result may include a few Bloom filter false positives."""

    def shingle_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, bounds = method.shingles(batch["text"])
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shingles": to_list_array(shingles.view(np.int64), bounds),
            }
        )

    texts = BloomFilter(wanted, "node").passed(docs.withColumnRenamed("doc_id", "node"))
    return materialize_table(
        map_slices(texts, shingle_batch, "node long, shingles array<long>")
    )


def _meets_threshold(overlap: str, total: str, method: MinHashConfig) -> Column:
    """Check the Jaccard threshold in exact arithmetic, given the `overlap` of two sets and their `total` size."""
    numerator, denominator = Fraction(str(method.threshold)).as_integer_ratio()
    return F.expr(
        f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({total})"
    )


def _signatures_agree(method: MinHashConfig) -> Column:
    """Check that `signature_a` and `signature_b` differ in at most `max_mismatches` MinHash values."""
    words_per_plane = method.hashes // 64
    word_indices = [
        range(word, words_per_plane * _SIGNATURE_BITS, words_per_plane)
        for word in range(words_per_plane)
    ]
    mismatch_masks = [
        " | ".join(f"(signature_a[{i}] ^ signature_b[{i}])" for i in indices)
        for indices in word_indices
    ]
    return (
        F.expr(" + ".join(f"bit_count({mask})" for mask in mismatch_masks))
        <= method.max_mismatches
    )


def _rename_for_pair_side(nodes: DataFrame, end: str, *join_keys: str) -> DataFrame:
    """Rename node columns for one side of a pair, e.g. `node` to `a` and `shingles` to `shingles_a`."""
    renames = {name: f"{name}_{end}" for name in nodes.columns if name not in join_keys}
    return nodes.withColumnsRenamed(renames | {"node": end})


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    return null_safe_join(
        null_safe_join(pairs, _rename_for_pair_side(nodes, "b"), ["b"]),
        _rename_for_pair_side(nodes, "a"),
        ["a"],
    )


def _filter_by_signature(
    pairs: DataFrame, signatures: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Keep the pairs whose signatures are within the mismatch limit."""
    return (
        _join_pair_nodes(pairs, signatures)
        .filter(_signatures_agree(method))
        .select(*pairs.columns)
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Keep the pairs whose exact Jaccard similarity meets the threshold."""
    is_similar = _meets_threshold(
        "size(array_intersect(shingles_a, shingles_b))",
        "size(shingles_a) + size(shingles_b)",
        method,
    )
    return (
        _join_pair_nodes(pairs, shingle_sets).filter(is_similar).select(*pairs.columns)
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `node`, `bucket` and bucket `size` for the members of every bucket with more than one node."""
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize_table(
        entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return materialize_table(
        join_groups(
            BloomFilter(shared_buckets, "bucket").passed(entries),
            shared_buckets,
            ["bucket"],
        )
    )


def _hub_pairs(
    members: DataFrame, signatures: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Pair each member with its bucket's hub: the node with the most collisions, typically the original document."""
    collision_counts = members.groupBy("node").agg(
        F.sum(F.col("size") - 1).alias("mates")
    )
    hubs = (
        members.join(collision_counts, "node")
        .groupBy("bucket", "size")
        .agg(F.expr("min_by(node, (-mates, node)) AS b"))
    )
    candidate_pairs = join_groups(
        members.selectExpr("bucket", "node AS a"), materialize_table(hubs), ["bucket"]
    )
    return _filter_by_signature(
        candidate_pairs.filter("a != b").select("a", "b").distinct(), signatures, method
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, flagged `outside` if not in the bucket's largest component.

    Any pair that can still merge two components has an `outside` member, so a huge component is never self-joined.
    """
    bucket_stats = members.groupBy("bucket", "component").count().groupBy("bucket")
    bucket_stats = bucket_stats.agg(
        F.expr("min_by(component, (-count, component)) AS largest"),
        F.count("*").alias("parts"),
    )
    mixed_buckets = null_safe_join(
        members, bucket_stats.filter("parts > 1"), ["bucket"]
    )
    return mixed_buckets.selectExpr(*members.columns, "component != largest AS outside")


def _find_cross_component_pairs(
    shingle_sets: DataFrame, method: MinHashConfig
) -> DataFrame:
    """Generate candidate pairs across components using prefix filtering (Xiao et al., 2008).

    With shingles sorted by ascending frequency, both sets need enough `remaining` shingles from their first
    shared one onward. A set is pruned from a shingle's posting list if it fails this test even against the
    smallest set in that list. This avoids pairing pages that only share a template, and variants just below
    the threshold.
    """
    tokens = shingle_sets.selectExpr(
        "node", "component", "size(shingles) AS n", "explode(shingles) AS bucket"
    )
    spans_components = F.expr("min(component) < max(component) AS across")
    shared_tokens = (
        tokens.groupBy("bucket")
        .agg(F.count("*").alias("size"), spans_components)
        .filter("across")
    )
    sorted_tokens = join_groups(tokens, shared_tokens, ["bucket"]).groupBy(
        "node", "component", "n"
    )
    sorted_tokens = sorted_tokens.agg(
        F.expr("sort_array(collect_set((size, bucket))).bucket AS buckets")
    )
    prefix = f"slice(buckets, 1, greatest(size(buckets) - int(n * {method.threshold}) + 1, 0))"
    prefixes = sorted_tokens.selectExpr(
        "node", "component", "n", "size(buckets) AS shared", f"posexplode({prefix})"
    )
    prefixes = prefixes.selectExpr(
        "node", "component", "n", "col AS bucket", "shared - pos AS remaining"
    )
    prefixes = materialize_table(prefixes)
    prefixes = null_safe_join(
        prefixes, prefixes.groupBy("bucket").agg(F.min("n").alias("fewest")), ["bucket"]
    )
    prefixes = materialize_table(
        _find_unresolved_members(
            prefixes.filter(_meets_threshold("remaining", "n + fewest", method))
        )
    )
    pairs = fan_out(
        _rename_for_pair_side(prefixes.filter("outside"), "b", "bucket"),
        _rename_for_pair_side(prefixes, "a", "bucket"),
        ["bucket"],
    )
    pairs = pairs.filter("NOT outside_a OR component_a < component_b")
    pairs = pairs.filter(
        _meets_threshold("least(remaining_a, remaining_b)", "n_a + n_b", method)
    )
    return pairs.select("a", "b", "component_a", "component_b").distinct()


def _remap_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    joined = null_safe_join(
        df,
        components.selectExpr("node AS component", "component AS merged"),
        ["component"],
        "left",
    )
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for every row.

    `component_id` is the smallest id in the row's cluster, and `kept` is true if that is the row's own id.

    Identical shingle sets are first collapsed into one node. The first pass compares each bucket's members
    with a single hub, which connects almost everything in linear time. The second uses an exact prefix
    filter to generate candidates among bucket members that are still in different components. This finds
    everything that an all-pairs comparison within each bucket would, without self-joining any bucket.

    Rows whose text is null or has no words never match. Neither do rows with a null id, which are kept and
    have a null `component_id`. Duplicate rows are all returned, with the same `kept` value.
    """
    docs = select_id_and_text(docs)
    sketches = materialize_table(_compute_sketches(docs, method))
    is_eligible = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = [F.first(name).alias(name) for name in ("buckets", "signature")]
    nodes = sketches.filter(is_eligible).groupBy("fingerprint")
    nodes = materialize_table(
        nodes.agg(
            F.min("doc_id").alias("node"), F.count("*").alias("size"), *sketch_aggs
        )
    )
    members = _get_bucket_members(nodes)
    signatures = nodes.select("node", "signature")

    hub_pairs = materialize_table(_hub_pairs(members, signatures, method))
    shingle_sets = _compute_shingle_sets(
        docs, hub_pairs.selectExpr("explode(array(a, b)) AS node"), method
    )
    hub_components = find_connected_components(
        _verify_pairs(hub_pairs, shingle_sets, method)
    )

    assigned_members = materialize_table(
        _remap_components(
            members.selectExpr("bucket", "node", "node AS component"), hub_components
        )
    )
    unresolved = materialize_table(
        _find_unresolved_members(assigned_members)
        .select("node", "component")
        .distinct()
    )
    shingle_sets = _compute_shingle_sets(docs, unresolved, method)
    cross_edges = _verify_pairs(
        _filter_by_signature(
            _find_cross_component_pairs(shingle_sets.join(unresolved, "node"), method),
            signatures,
            method,
        ),
        shingle_sets,
        method,
    )
    merged_components = find_connected_components(
        cross_edges.selectExpr("component_a AS a", "component_b AS b")
    )

    clusters = _remap_components(
        _remap_components(
            nodes.selectExpr("fingerprint", "size", "node AS component"), hub_components
        ),
        merged_components,
    )
    doc_fingerprints = sketches.select("doc_id", "n_shingles", "fingerprint")
    clustered_docs = join_groups(
        doc_fingerprints.filter(is_eligible),
        materialize_table(clusters),
        ["fingerprint"],
    )
    ineligible_docs = doc_fingerprints.filter(~is_eligible).select(
        "doc_id", "n_shingles", "doc_id"
    )
    all_docs = clustered_docs.selectExpr(
        "doc_id", "n_shingles", "component AS component_id"
    ).union(ineligible_docs)
    return all_docs.selectExpr("*", "doc_id <=> component_id AS kept")


def drop_near_duplicates(
    docs: DataFrame, method: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, unchanged. Dropping a row drops all rows with the same id."""
    duplicate_ids = materialize_table(
        near_duplicates(docs, method).filter("NOT kept").select("doc_id")
    )
    bloom_filter = BloomFilter(duplicate_ids, "doc_id")
    return bloom_filter.rejected(docs).unionByName(
        bloom_filter.passed(docs).join(duplicate_ids, "doc_id", "left_anti")
    )
