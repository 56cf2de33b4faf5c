"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Input rows have an integer `vec_id`, an `embedding` and a `label`. Embeddings are quantized by rounding down
to integers and scored by exact inner product. Results are ranked by descending score, then ascending id.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappush, heappushpop
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import flatten_lists, enumerate_runs
from grantscope.operators.joins import repartition_by_keys, union_by_name
from grantscope.operators.ordering import top_n_per_key
from grantscope.session import materialize_table

_NO_SCORE = np.iinfo(np.int64).min
_STRASSEN_LEAF_SIZE = 16
_TILE_ANCHORS, _TILE_CANDIDATES = 256, 512
# Per-row overhead added to the vector size, so that the row count of a block is bounded too.
_ROW_WEIGHT = 32


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings, including the number of `positives` per anchor and `negatives` per positive.

    A negative must score between `low_percent` and `high_percent` of its positive's score, inclusive: lower
    scores are too easy, and higher ones are probably mislabelled. Components are multiplied by `scale` before
    rounding. Each task holds about `block_values` vector components per side; this does not affect results.
    """

    positives: int = 5
    negatives: int = 3
    low_percent: int = 50
    high_percent: int = 95
    scale: int = 256
    block_values: int = 2**21

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.scale, self.block_values) < 1:
            raise ValueError(
                "positives, negatives, scale and block_values must be positive"
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the percentages must rise from 0 to 100")

    def window(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive score bounds for the negatives of each positive score, avoiding overflow."""
        quotient, remainder = np.divmod(scores, 100)
        low = quotient * self.low_percent + (remainder * self.low_percent + 99) // 100
        return low, quotient * self.high_percent + remainder * self.high_percent // 100


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split a matrix into four quadrants in row-major order, zero-padding odd dimensions."""
    if any(dim % 2 for dim in matrix.shape):
        matrix = np.pad(matrix, [(0, dim % 2) for dim in matrix.shape])
    mid_row, mid_col = (dim // 2 for dim in matrix.shape)
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )


def strassen_multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = _STRASSEN_LEAF_SIZE
) -> np.ndarray:
    """Multiply two int64 matrices recursively using seven half-size products (Strassen, 1969).

    Intermediate sums may overflow and wrap around, but every result entry that fits in 64 bits is exact.
    """
    if min(*left.shape, right.shape[1]) <= leaf_size:
        return left @ right
    (a, b, c, d), (e, f, g, h) = _split_quadrants(left), _split_quadrants(right)
    factors = [
        (a + d, e + h),
        (c + d, e),
        (a, f - h),
        (d, g - e),
        (a + b, h),
        (c - a, e + f),
        (b - d, g + h),
    ]
    m1, m2, m3, m4, m5, m6, m7 = (
        strassen_multiply(x, y, leaf_size) for x, y in factors
    )
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[
        : len(left), : right.shape[1]
    ]


class TopKHeaps:
    """One bounded min-heap of (score, -id) per query.

    Each heap retains its top `size` entries regardless of insertion order, so heaps from different
    blocks can be merged by taking the top entries of their union.
    """

    def __init__(self, num_queries: int, size: int):
        self._heaps: list[list[tuple[int, int]]] = [[] for _ in range(num_queries)]
        self._size = size
        self._floors = np.full(num_queries, _NO_SCORE + 1)

    def offer(self, scores: np.ndarray, mask: np.ndarray, ids: np.ndarray) -> None:
        """Update each query's heap from its row of `scores` where `mask` is true. Column `ids` must be ascending."""
        scores, queries = np.where(mask, scores, _NO_SCORE), np.arange(len(scores))
        for _ in range(self._size):
            best_columns = scores.argmax(axis=1)
            best_scores = scores[queries, best_columns]
            queries_to_update = np.flatnonzero(best_scores >= self._floors)
            if not len(queries_to_update):
                return
            scores[queries, best_columns] = _NO_SCORE
            for query in queries_to_update.tolist():
                heap = self._heaps[query]
                push = heappush if len(heap) < self._size else heappushpop
                push(heap, (int(best_scores[query]), -int(ids[best_columns[query]])))
                if len(heap) == self._size:
                    self._floors[query] = heap[0][0]

    def entries(self) -> np.ndarray:
        """Return all heap entries as an array with three rows: query index, id and score."""
        records = [
            (query, -negated_id, score)
            for query, heap in enumerate(self._heaps)
            for score, negated_id in heap
        ]
        return np.array(records, np.int64).reshape(-1, 3).T


@dataclass(frozen=True)
class _Tile:
    """A batch of anchors or candidates, with integer-encoded labels and vectors zero-padded to a common width."""

    rows: pa.RecordBatch
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, labels: pa.Array, width: int) -> "_Tile":
        components, bounds = flatten_lists(batch["vector"])
        vectors = np.zeros((len(batch), width), np.int64)
        vectors[enumerate_runs(np.diff(bounds))] = components.to_numpy()
        label_codes = pc.index_in(batch["label"], labels).to_numpy()
        return cls(
            batch,
            batch["vec_id"].to_numpy(),
            label_codes,
            vectors,
            np.linalg.norm(vectors, axis=1),
        )

    def against(self, others: list["_Tile"]) -> Iterator[tuple[np.ndarray, ...]]:
        """Score against each other tile, yielding its ids, the scores, and the same-label and different-label masks."""
        for other in others:
            eligible = (self.ids[:, None] != other.ids) & (
                self.norms[:, None] * other.norms < 2.0**63
            )
            same_label = self.labels[:, None] == other.labels
            yield other.ids, strassen_multiply(
                self.vectors, other.vectors.T
            ), eligible & same_label, eligible & ~same_label


def _select_positives(
    anchors: _Tile, candidates: list[_Tile], mining: MiningConfig
) -> list[np.ndarray]:
    heaps = TopKHeaps(len(anchors.ids), mining.positives)
    for ids, scores, same_label, _ in anchors.against(candidates):
        heaps.offer(scores, same_label, ids)
    anchor_idx, ids, scores = heaps.entries()
    return [anchors.ids[anchor_idx], ids, scores]


def _select_negatives(
    anchors: _Tile, candidates: list[_Tile], mining: MiningConfig
) -> list[np.ndarray]:
    positives, bounds = flatten_lists(anchors.rows["positives"])
    positive_ids, positive_scores = (field.to_numpy() for field in positives.flatten())
    anchor_idx, (low, high) = enumerate_runs(np.diff(bounds))[0], mining.window(
        positive_scores[:, None]
    )
    heaps = TopKHeaps(len(anchor_idx), mining.negatives)
    for ids, scores, _, different_label in anchors.against(candidates):
        candidate_scores = scores[anchor_idx]
        heaps.offer(
            candidate_scores,
            different_label[anchor_idx]
            & (candidate_scores >= low)
            & (candidate_scores <= high),
            ids,
        )
    positive_idx, ids, scores = heaps.entries()
    return [
        anchors.ids[anchor_idx[positive_idx]],
        positive_ids[positive_idx],
        ids,
        positive_scores[positive_idx],
        scores,
    ]


@dataclass(frozen=True)
class _Grid:
    """A broadcast-free cross join that hash-partitions both sides into bounded blocks, with one cell per block pair."""

    candidates: DataFrame
    anchor_blocks: int
    candidate_blocks: int
    mining: MiningConfig

    @classmethod
    def of(cls, vectors: DataFrame, mining: MiningConfig) -> "_Grid":
        weight = F.size("vector") + _ROW_WEIGHT
        totals = vectors.select(
            F.sum(F.when(F.col("is_anchor"), weight)), F.sum(weight)
        ).first()
        anchor_blocks, candidate_blocks = (
            ceil((total or 1) / mining.block_values) for total in totals
        )
        min_candidate_blocks = ceil(
            2 * vectors.sparkSession.sparkContext.defaultParallelism / anchor_blocks
        )
        return cls(
            vectors.withColumn("is_anchor", F.lit(False)),
            anchor_blocks,
            max(candidate_blocks, min_candidate_blocks),
            mining,
        )

    def search(
        self,
        anchors: DataFrame,
        select_fn: Callable[..., list[np.ndarray]],
        columns: list[str],
    ) -> DataFrame:
        """Apply `select_fn` to each anchor tile and each candidate block's tiles, naming its outputs `columns`."""
        mining = self.mining
        schema = pa.schema([(name, pa.int64()) for name in columns])

        def search_cell(cell: pa.Table) -> pa.Table:
            labels = pc.unique(cell["label"])
            width = pc.max(pc.list_value_length(cell["vector"])).as_py()

            def build_tiles(mask: pa.Array, size: int) -> list[_Tile]:
                batches = (
                    cell.filter(mask)
                    .sort_by("vec_id")
                    .combine_chunks()
                    .to_batches(size)
                )
                return [
                    _Tile.of(batch, labels, width) for batch in batches if len(batch)
                ]

            candidates = build_tiles(pc.invert(cell["is_anchor"]), _TILE_CANDIDATES)
            results = [
                select_fn(tile, candidates, mining)
                for tile in build_tiles(cell["is_anchor"], _TILE_ANCHORS)
            ]
            return pa.Table.from_batches(
                [pa.record_batch(arrays, schema=schema) for arrays in results], schema
            )

        def replicate_to_cells(
            df: DataFrame,
            block_col: str,
            num_blocks: int,
            replica_col: str,
            num_replicas: int,
        ) -> DataFrame:
            block_expr = f"int(pmod(xxhash64(vec_id), {num_blocks})) AS {block_col}"
            return df.selectExpr(
                "*",
                block_expr,
                f"explode(sequence(0, {num_replicas - 1})) AS {replica_col}",
            )

        anchor_axis = ("anchor_block", self.anchor_blocks)
        candidate_axis = ("candidate_block", self.candidate_blocks)
        replicated = union_by_name(
            replicate_to_cells(anchors, *anchor_axis, *candidate_axis),
            replicate_to_cells(self.candidates, *candidate_axis, *anchor_axis),
        )
        cells = repartition_by_keys(
            replicated, "anchor_block", "candidate_block"
        ).groupBy("anchor_block", "candidate_block")
        return cells.applyInArrow(
            search_cell, ", ".join(f"{name} long" for name in columns)
        )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Drop invalid rows and deduplicate by id, returning a string `label`, a quantized `vector` and `is_anchor`."""
    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < float("inf")
    )
    row = F.struct(
        F.col("label").cast("string").alias("label"),
        F.transform(
            "embedding", lambda component: F.floor(component.cast("double") * scale)
        ).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    valid_rows = embeddings.filter(
        F.isnotnull("vec_id") & F.isnotnull("label") & is_finite
    )
    valid_rows = valid_rows.select(F.col("vec_id").cast("long"), row.alias("row"))
    return (
        valid_rows.groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def hard_negatives(
    embeddings: DataFrame, is_anchor: Column, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with both scores and the negative's 1-based `rank`.

    Rows matching `is_anchor` are scored against all rows in two passes. The first finds each anchor's top
    positives among the other rows with the same label. The second finds the top rows with a different label
    within each positive's score window.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored. Rows that share
    an id, identical or not, are deduplicated by keeping the smallest by string label, then vector. Shorter
    vectors, including empty ones, are zero-padded. Pairs whose norms multiply to 2**63 or more are skipped.
    A positive with no negatives in its window produces no rows, and empty input gives an empty result.
    """
    vectors = materialize_table(
        _quantize_embeddings(embeddings, is_anchor, mining.scale)
    )
    grid = _Grid.of(vectors, mining)
    anchors = vectors.filter("is_anchor")

    local_top_k = grid.search(anchors, _select_positives, ["vec_id", "id", "score"])
    positives = top_n_per_key(
        local_top_k, ["vec_id"], [F.desc("score"), "id"], mining.positives
    )
    positives = positives.groupBy("vec_id").agg(
        F.collect_list(F.struct("id", "score")).alias("positives")
    )

    key_cols = ["anchor_id", "positive_id"]
    value_cols = ["negative_id", "positive_score", "negative_score"]
    local_top_k = grid.search(
        materialize_table(anchors.join(positives, "vec_id")),
        _select_negatives,
        key_cols + value_cols,
    )
    negatives = top_n_per_key(
        local_top_k,
        key_cols,
        [F.desc("negative_score"), "negative_id"],
        mining.negatives,
    )
    return negatives.select(*key_cols, F.col("place").alias("rank"), *value_cols)
