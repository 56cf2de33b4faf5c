"""Pack documents into training sequences with best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full windows plus one remainder. Pieces are
then assigned, longest first, to the open window with the smallest remaining capacity that fits them.
"""

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from grantscope.llm.batches import (
    BoundedCache,
    to_list_array,
    sizes_to_bounds,
    broadcast_model,
    flatten_lists,
    select_id_and_text,
    map_slices,
    enumerate_runs,
    words,
)
from grantscope.llm.byte_bpe import encode_parts
from grantscope.session import materialize_table

WINDOW = 2048
PIECES_PER_SHARD = 20_000


class Encoder(Protocol):
    """Interface for encoding texts as token ids, implemented by `WordEncoder` and `ByteCodec`, for example."""

    def ids(self, texts: pa.Array) -> pa.ListArray: ...


class WordEncoder:
    """Encoder for a `tokenizers` file that drops whitespace. Words encode independently, so their ids are cached."""

    def __init__(self, tokenizer_file: str | os.PathLike):
        self._tokenizer = Tokenizer.from_file(os.fspath(tokenizer_file))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = BoundedCache(self._encode_words)
        probe_text = " It's  two\nlines, 42 words. "
        if (
            self.ids(pa.array([probe_text]))[0].as_py()
            != self._tokenizer.encode(probe_text, add_special_tokens=False).ids
        ):
            raise ValueError(f"{tokenizer_file} doesn't encode words independently")

    def _encode_words(self, word_list: list[str]) -> pa.Array:
        encoded_batches = [
            (np.array(encoding.ids, np.int32), sizes)
            for encoding, sizes in encode_parts(self._tokenizer, word_list)
        ]
        ids, sizes = map(np.concatenate, zip(*encoded_batches, strict=True))
        return to_list_array(ids, sizes_to_bounds(sizes))

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        all_words, word_offsets = words(texts)
        ids, bounds = flatten_lists(self._memo(all_words))
        return to_list_array(ids, bounds[word_offsets])


class WindowCapacityIndex:
    """Segment tree that indexes open windows by remaining capacity.

    Leaf `c` is true if some window has exactly `c` tokens free, and an inner node is true if any leaf
    below it is. Lookups are logarithmic in the window size, regardless of how many windows are open.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._tree = [False] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)
        self._opened = 0
        self._mark(window, True)

    def _mark(self, capacity: int, available: bool) -> None:
        node = self._leaves + capacity
        while node and self._tree[node] != available:
            self._tree[node] = available
            available = available or self._tree[node ^ 1]
            node //= 2

    def _tightest(self, length: int) -> int:
        """Return the smallest available capacity of at least `length`. An empty window is always available."""
        node = self._leaves + length
        while not self._tree[node]:
            node = node // 2 + 1 if node % 2 else node + 1
        while node < self._leaves:
            node = 2 * node if self._tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting window and return the window's index and the piece's offset in it."""
        capacity = self._tightest(length)
        if capacity == self._window:
            window_idx, self._opened = self._opened, self._opened + 1
        else:
            window_idx = self._with_room[capacity].pop()
            self._mark(capacity, bool(self._with_room[capacity]))
        if capacity > length:
            self._with_room[capacity - length].append(window_idx)
            self._mark(capacity - length, True)
        return window_idx, self._window - capacity


def split_into_pieces(
    docs: DataFrame, encoder: Encoder, end_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split the token ids into full windows plus a remainder.

    Each piece has `doc_id`, the `start` and `length` of its `ids` within the document's `doc_tokens`, and
    `ids_crc32`, the checksum of the ids as little-endian 32-bit integers. A null or empty text yields one
    piece containing only `end_id`. Duplicate rows and rows with a null id are processed like any other.
    """
    broadcast_encoder = broadcast_model(docs.sparkSession, encoder)

    def split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, bounds = flatten_lists(broadcast_encoder.value.ids(batch["text"]))
        ids, doc_lengths = (
            np.insert(ids.to_numpy().astype("<i4"), bounds[1:], end_id),
            np.diff(bounds) + 1,
        )
        doc_idx, piece_idx = enumerate_runs(-(-doc_lengths // window))
        piece_lengths = np.minimum(doc_lengths[doc_idx] - piece_idx * window, window)
        piece_bounds = sizes_to_bounds(piece_lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "start": piece_idx * window,
            "length": piece_lengths,
            "ids_crc32": np.array(
                [
                    zlib.crc32(ids[start:end])
                    for start, end in pairwise(piece_bounds.tolist())
                ],
                np.int64,
            ),
            "doc_tokens": doc_lengths[doc_idx],
            "ids": to_list_array(ids, piece_bounds),
        }
        yield pa.record_batch(columns)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"
    return map_slices(select_id_and_text(docs), split_batch, schema)


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, pieces_per_shard: int = PIECES_PER_SHARD
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each piece from `split_into_pieces`.

    Pieces are contiguous within a sequence, but sequence ids may have gaps. Pieces are hash-partitioned
    into shards, so each shard follows the corpus's length distribution, and each shard streams through
    one packer. This wastes about half a window per shard. Ties in length are broken by id and start, so
    the result doesn't depend on the cluster. Duplicate pieces are all packed. Drop `ids` first if only
    the packing plan is needed.
    """
    pieces = materialize_table(pieces.drop("sequence_id", "offset"))
    num_pieces, num_invalid = pieces.selectExpr(
        "count(*)", f"count_if((length BETWEEN 1 AND {window}) IS NOT TRUE)"
    ).first()
    if num_invalid:
        raise ValueError(f"{num_invalid} pieces don't have from 1 to {window} tokens")
    num_shards = num_pieces // pieces_per_shard + 1

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, capacity_index = None, None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["sequence_id"].to_pylist(),
                batch["length"].to_pylist(),
                strict=True,
            ):
                if shard != current_shard:
                    current_shard = shard
                    capacity_index = WindowCapacityIndex(window)
                window_idx, offset = capacity_index.place(length)
                assignments.append((window_idx * num_shards + shard, offset))
            sequence_ids, offsets = map(
                pa.array, np.array(assignments, np.int64).reshape(-1, 2).T
            )
            yield batch.set_column(
                batch.num_columns - 1, "sequence_id", sequence_ids
            ).append_column("offset", offsets)

    # `sequence_id` initially holds the shard id, which is also the id of the shard's first sequence.
    key_columns = ["doc_id", "start", "ids_crc32"]
    sharded_df = pieces.withColumn(
        "sequence_id", F.pmod(F.xxhash64(*key_columns), F.lit(num_shards))
    )
    sorted_df = sharded_df.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", F.desc("length"), *key_columns
    )
    return sorted_df.mapInArrow(
        pack_partition, StructType([*sharded_df.schema]).add("offset", "long")
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with `input_ids`, plus the `doc_ids` and `lengths` needed for an attention mask.

    Sequences are padded to the window size, except for power-of-two lengths, which already batch efficiently.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    sequences = packed_df.groupBy("sequence_id").agg(
        sorted_pieces, F.sum("length").alias("n_tokens")
    )
    padding = f"array_repeat({pad_id}, int(if(bit_count(n_tokens) = 1, 0, {window} - n_tokens)))"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        f"concat(flatten(parts.ids), {padding}) AS input_ids",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
    )
