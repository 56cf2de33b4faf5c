"""Align the output of two tokenizers, A and B, on the same text, and count how often their token ids are linked.

Two tokens are linked if their byte ranges overlap. A cut is a byte offset where both tokenizers end a
token. Cuts split the tokens into groups that decode to the same bytes on both sides.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    to_list_array,
    sizes_to_bounds,
    broadcast_model,
    flatten_lists,
    split_fragments,
    select_id_and_text,
    map_slices,
    iter_slices,
    to_utf8_bytes,
)
from grantscope.llm.spelling import FragmentEncoder
from grantscope.session import materialize_table

# Limits the broadcast of the most frequent id pairs, which take 17 bytes each.
MAX_BROADCAST_PAIRS = 2**20

_LANE_TOKENS = 500
_SLICE_SIZE = 2**20
_SEPARATORS = ",|;"

# Computes an annotation for a text from its serialized groups, passed as consecutive byte chunks.
AlignmentAnnotator = Callable[[list[memoryview]], str]


def align_token_offsets(
    offsets_a: np.ndarray, offsets_b: np.ndarray, bounds_a: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the A and B token indices of every link in a batch, in text order, and whether a cut follows it.

    `offsets_a` and `offsets_b` are the byte offsets of each side's tokens. This is a vectorized two-pointer
    merge: every document is a lane in one state array, with a pointer into A, a pointer into B, and a stop
    index. Each iteration emits one link per lane, advances the pointers whose token ends first, and drops
    finished lanes. Long documents are split across lanes, so the iteration count doesn't grow with length.
    """
    lane_bounds = np.union1d(bounds_a, np.arange(0, bounds_a[-1], _LANE_TOKENS))
    ends_a, ends_b = offsets_a[1:], offsets_b[1:]
    state = np.stack(
        [
            lane_bounds[:-1],
            np.searchsorted(ends_b, offsets_a[lane_bounds[:-1]], "right"),
            lane_bounds[1:],
        ]
    )
    # The sum of the two pointers increases with each link, so using it as the output index preserves link order.
    emitted = np.full(len(ends_a) + len(ends_b), -1, np.int32)
    cuts = np.zeros(len(emitted), bool)
    while state.size:
        a, b, stop = state
        slots, end_diff = a + b, ends_a[a] - ends_b[b]
        emitted[slots], cuts[slots] = a, end_diff == 0
        a += end_diff <= 0
        b += end_diff >= 0
        if not (active := a < stop).all():
            state = state.compress(active, axis=1)
    slots = np.flatnonzero(emitted >= 0)
    link_a = emitted[slots]
    return link_a, slots.astype(np.int32) - link_a, cuts[slots]


@dataclass(frozen=True)
class Alignment:
    """A batch's tokens and links, stored as flat arrays with per-text offsets. Links index into the id arrays."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    bounds_a: np.ndarray
    bounds_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    cuts: np.ndarray

    @cached_property
    def link_bounds(self) -> np.ndarray:
        """Per-text offsets into the link arrays."""
        return np.searchsorted(self.link_a, self.bounds_a.astype(np.int32))

    def sizes(self) -> dict[str, np.ndarray]:
        """Return the number of A tokens, B tokens, groups and links in each text."""
        group_bounds = np.searchsorted(np.flatnonzero(self.cuts), self.link_bounds)
        bounds = {
            "n_a": self.bounds_a,
            "n_b": self.bounds_b,
            "n_groups": group_bounds,
            "n_links": self.link_bounds,
        }
        return {name: np.diff(values) for name, values in bounds.items()}

    def lists(self) -> dict[str, pa.ListArray]:
        """Return each text's token ids and, for each link, both tokens' positions in the text and the cut flag."""
        link_counts = np.diff(self.link_bounds)
        starts_a, starts_b = (
            np.repeat(bounds[:-1].astype(np.int32), link_counts)
            for bounds in (self.bounds_a, self.bounds_b)
        )
        return {
            "ids_a": to_list_array(self.ids_a, self.bounds_a),
            "ids_b": to_list_array(self.ids_b, self.bounds_b),
            "link_a": to_list_array(self.link_a - starts_a, self.link_bounds),
            "link_b": to_list_array(self.link_b - starts_b, self.link_bounds),
            "cuts": to_list_array(self.cuts, self.link_bounds),
        }


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_bounds(values)[bounds])


class Aligner:
    """Aligns two tokenizers on text with a leading space added, following the SentencePiece convention.

    `summaries` processes passages of about `passage_size` bytes at a time. The size doesn't affect results.
    """

    def __init__(
        self, a: FragmentEncoder, b: FragmentEncoder, passage_size: int = _SLICE_SIZE
    ):
        self.a = a
        self.b = b
        self.passage_size = passage_size
        self.pair_type = np.dtype("<i4" if len(a) * len(b) < 2**31 else "<i8")
        self._numerals = pa.array(
            [
                f"{token_id}{sep}"
                for token_id in range(max(len(a), len(b)))
                for sep in _SEPARATORS
            ]
        )

    def align(self, texts: pa.Array) -> Alignment:
        """Align a batch of texts. A text has no tokens if it is empty or either tokenizer can't encode it losslessly."""
        return self._align_spaced(self._spaced(texts))

    def summaries(
        self, texts: pa.Array, notes: Mapping[str, AlignmentAnnotator]
    ) -> dict[str, pa.Array]:
        """Return each text's `Alignment.sizes`, its linked id `pairs` as packed integers, and its `notes` annotations.

        Passages end at token boundaries guaranteed by both tokenizers, so no link or group spans two
        passages, and only the output grows with text length. A text has no tokens if any of its passages
        can't be encoded losslessly.
        """
        passages, bounds = split_fragments(self._spaced(texts), self._passage_ends)
        sizes, pairs, groups = [], [], []
        for batch_slice in iter_slices(passages, self.passage_size):
            alignment = self._align_spaced(passages[batch_slice])
            sizes.append(alignment.sizes())
            pairs += self._packed_pairs(alignment)
            groups += self._written_groups(alignment) if notes else []
        sizes = {
            name: np.concatenate([batch_sizes[name] for batch_sizes in sizes])
            for name in sizes[0]
        }
        is_lossless = _sums(sizes["n_links"] == 0, bounds) == 0
        text_spans = list(
            map(
                slice,
                bounds[:-1].tolist(),
                np.where(is_lossless, bounds[1:], bounds[:-1]).tolist(),
            )
        )

        def get_group_chunks(span: slice) -> list[memoryview]:
            chunks = groups[span]
            return chunks and [*chunks[:-1], chunks[-1][:-1]]

        return {
            **{
                name: pa.array(_sums(values, bounds) * is_lossless)
                for name, values in sizes.items()
            },
            "pairs": pa.array(
                [b"".join(pairs[span]) for span in text_spans], pa.binary()
            ),
            **{
                name: pa.array(
                    [annotate(get_group_chunks(span)) for span in text_spans],
                    pa.string(),
                )
                for name, annotate in notes.items()
            },
        }

    @staticmethod
    def _spaced(texts: pa.Array) -> pa.Array:
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _passage_ends(self, data: np.ndarray) -> np.ndarray:
        """Mark the first split point shared by both tokenizers after each multiple of the passage size."""
        is_end = np.zeros(len(data[1:]), bool)
        for start in range(self.passage_size, len(data), self.passage_size):
            window = data[start : start + self.passage_size]
            is_end[
                start + np.flatnonzero(self.a.cuts(window) & self.b.cuts(window))[:1]
            ] = True
        return is_end

    def _align_spaced(self, texts: pa.Array) -> Alignment:
        encoded = self.a.encode(texts), self.b.encode(texts)
        both_valid = pc.and_(*map(pc.is_valid, encoded))
        (ids_a, bounds_a), (ids_b, bounds_b) = (
            flatten_lists(pc.if_else(both_valid, ids, None)) for ids in encoded
        )
        ids_a, ids_b = ids_a.to_numpy(), ids_b.to_numpy()
        links = align_token_offsets(
            sizes_to_bounds(self.a.widths[ids_a]),
            sizes_to_bounds(self.b.widths[ids_b]),
            bounds_a,
        )
        return Alignment(ids_a, ids_b, bounds_a, bounds_b, *links)

    def _packed_pairs(self, alignment: Alignment) -> list[np.ndarray]:
        pairs = (
            alignment.ids_a[alignment.link_a].astype(self.pair_type) * len(self.b)
            + alignment.ids_b[alignment.link_b]
        )
        return [
            pairs[start:end] for start, end in pairwise(alignment.link_bounds.tolist())
        ]

    def _written_groups(self, alignment: Alignment) -> list[memoryview]:
        """Serialize each passage's groups as decimal ids in ASCII, such as `7,8|30;9|31,32;`."""
        last_a = alignment.link_a[alignment.cuts]
        last_b = alignment.link_b[alignment.cuts]
        group_sizes = np.column_stack(
            [
                np.diff(last_a, prepend=np.int32(-1)),
                np.diff(last_b, prepend=np.int32(-1)),
            ]
        )
        from_a = np.repeat(
            np.tile([True, False], len(group_sizes)), group_sizes.ravel()
        )
        string_indices = np.empty(len(from_a), np.int32)
        for side_mask, ids, last, sep in (
            (from_a, alignment.ids_a, last_a, "|"),
            (~from_a, alignment.ids_b, last_b, ";"),
        ):
            side_indices = ids * len(_SEPARATORS)
            side_indices[last] += _SEPARATORS.index(sep)
            string_indices[np.flatnonzero(side_mask)] = side_indices
        data, offsets = to_utf8_bytes(self._numerals.take(string_indices))
        bounds = offsets[alignment.bounds_a + alignment.bounds_b].tolist()
        return [data[start:end].data for start, end in pairwise(bounds)]


def align_documents(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Return `doc_id` and the `Alignment.lists` columns for every row, without a shuffle.

    The lists are empty if the text is null or empty, or if a tokenizer can't encode it losslessly.
    Duplicate rows and rows with a null id are aligned like any other.
    """
    broadcast_aligner = broadcast_model(docs.sparkSession, aligner)

    def align_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **broadcast_aligner.value.align(batch["text"]).lists(),
            }
        )

    int_array_fields = ", ".join(
        f"{name} array<int>" for name in ("ids_a", "ids_b", "link_a", "link_b")
    )
    return map_slices(
        select_id_and_text(docs),
        align_batch,
        f"doc_id long, {int_array_fields}, cuts array<boolean>",
        size=_SLICE_SIZE,
    )


def _lookup_pairs(
    pairs: np.ndarray,
    bounds: np.ndarray,
    known_pairs: np.ndarray,
    link_counts: np.ndarray,
    is_best: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Look up a chunk of pairs in the sorted `known_pairs`. The per-text `bounds` may lie outside the chunk.

    Returns a three-row array with each text's sum of `is_best`, sum of `link_counts` and number of
    unmatched pairs, followed by the unmatched pairs themselves.
    """
    encoded, bounds = pa.array(pairs).dictionary_encode(), bounds.clip(0, len(pairs))
    unique_pairs = encoded.dictionary.to_numpy().astype(np.int64)
    codes = encoded.indices.to_numpy()
    positions = np.searchsorted(known_pairs, unique_pairs)
    found = np.searchsorted(known_pairs, unique_pairs, "right") > positions
    weights = np.zeros((2, len(unique_pairs)), np.int64)
    weights[:, found] = is_best[positions[found]], link_counts[positions[found]]
    unmatched = np.flatnonzero(~found[codes])
    sums = [
        *(_sums(row[codes], bounds) for row in weights),
        np.diff(np.searchsorted(unmatched, bounds)),
    ]
    return np.stack(sums), unique_pairs[codes[unmatched]]


class CorpusLinks:
    """Token links for an entire corpus. Texts are tokenized once, and their id pairs are saved in the shared folder.

    Texts are handled as in `align_documents`, and duplicate rows are each counted. `notes` maps output
    column names to annotators, which run in the same pass on each text's serialized groups, such as `7,8|30;9|31,32`.
    """

    def __init__(
        self,
        docs: DataFrame,
        aligner: Aligner,
        notes: Mapping[str, AlignmentAnnotator] | None = None,
    ):
        broadcast_aligner, notes = (
            broadcast_model(docs.sparkSession, aligner),
            notes or {},
        )

        def summarize_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **broadcast_aligner.value.summaries(batch["text"], notes),
                }
            )

        schema = (
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, pairs binary"
        )
        schema += "".join(f", {name} string" for name in notes)
        self._rows = materialize_table(
            map_slices(
                select_id_and_text(docs), summarize_batch, schema, size=_SLICE_SIZE
            ),
            "zstd",
        )
        self._pair_type = aligner.pair_type
        self._ids_b = len(aligner.b)

    @cached_property
    def _counts(self) -> DataFrame:
        pair_type = self._pair_type

        def count_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            pairs, link_counts = pc.value_counts(
                to_utf8_bytes(batch["pairs"])[0].view(pair_type)
            ).flatten()
            yield pa.record_batch(
                {"pair": pairs.cast(pa.int64()), "links": link_counts}
            )

        partial_counts = map_slices(
            self._rows.select("pairs"), count_pairs, "pair long, links long", by="pairs"
        )
        counts = materialize_table(
            partial_counts.groupBy("pair").agg(F.sum("links").alias("links"))
        )
        counts = counts.selectExpr(
            "*", f"pair DIV {self._ids_b} AS a_id", f"pair % {self._ids_b} AS b_id"
        )
        # Small enough to broadcast: at most one row per id in B's vocabulary.
        max_counts = F.broadcast(
            counts.groupBy("b_id").agg(F.max("links").alias("highest"))
        )
        return counts.join(max_counts, "b_id").selectExpr(
            "pair", "a_id", "b_id", "links", "links = highest AS best"
        )

    def id_pairs(self) -> DataFrame:
        """Return the number of `links` per `a_id` and `b_id`. `best` marks the most frequent pairs of each `b_id`."""
        return self._counts.drop("pair")

    def _frequent_pairs(self, limit: int) -> pa.Table:
        """Collect at most `limit` of the most frequent pairs, using a power-of-two count threshold to avoid sorting them."""
        bit_length = F.length(F.bin("links"))
        histogram = (
            self._counts.groupBy(bit_length.alias("bits"))
            .count()
            .toArrow()
            .sort_by([("bits", "descending")])
        )
        selected_buckets = histogram["bits"].to_numpy()[
            np.cumsum(histogram["count"].to_numpy()) <= limit
        ]
        return (
            self._counts.filter(bit_length.isin(selected_buckets.tolist()))
            .select("pair", "links", "best")
            .toArrow()
        )

    def scores(self, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS) -> DataFrame:
        """Return each row's sizes and annotations, with `n_best` and `count_sum`.

        `n_best` counts the row's links whose pair is `best`, and `count_sum` sums the corpus counts of its
        links' pairs. Counts for at most `max_broadcast_pairs` frequent pairs are broadcast, and the rest are
        looked up with a join, which therefore has no hot keys. The limit doesn't affect the result.
        """
        pair_type = self._pair_type
        frequent_pairs = self._frequent_pairs(max_broadcast_pairs).sort_by("pair")
        broadcast_counts = broadcast_model(
            self._rows.sparkSession,
            [column.to_numpy() for column in frequent_pairs.columns],
        )

        def score_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            data, bounds = to_utf8_bytes(batch["pairs"])
            pairs, bounds = data.view(pair_type), bounds // pair_type.itemsize
            starts = range(0, len(pairs) + 1, _SLICE_SIZE)
            lookups = (
                _lookup_pairs(
                    pairs[start : start + _SLICE_SIZE],
                    bounds - start,
                    *broadcast_counts.value,
                )
                for start in starts
            )
            sums, rare_pairs = zip(*lookups, strict=True)
            n_best, count_sum, n_rare = sum(sums)
            result = batch.drop_columns("pairs").append_column(
                "n_best", pa.array(n_best)
            )
            result = result.append_column("count_sum", pa.array(count_sum))
            yield result.append_column(
                "rare",
                to_list_array(np.concatenate(rare_pairs), sizes_to_bounds(n_rare)),
            )

        schema = (
            self._rows.drop("pairs").schema.toDDL()
            + ", n_best long, count_sum long, rare array<long>"
        )
        frequent_scores = map_slices(self._rows, score_batch, schema, by="pairs")
        partial_scores = materialize_table(
            frequent_scores.withColumn("_row", F.monotonically_increasing_id())
        )
        rare_by_row = (
            partial_scores.select("_row", F.explode("rare").alias("pair"))
            .join(self._counts, "pair")
            .groupBy("_row")
        )
        rare_scores = rare_by_row.agg(
            F.count_if("best").alias("_n_best"), F.sum("links").alias("_count_sum")
        )
        totals = {
            name: F.col(name) + F.col(f"_{name}") for name in ("n_best", "count_sum")
        }
        merged_scores = (
            partial_scores.filter("size(rare) > 0")
            .join(rare_scores, "_row")
            .withColumns(totals)
        )
        output_cols = frequent_scores.drop("rare").columns
        return (
            partial_scores.filter("size(rare) = 0")
            .select(*output_cols)
            .union(merged_scores.select(*output_cols))
        )
