"""Substring deduplication: remove passages that also occur in a document with a smaller id, using fixed-block anchors.

1. Index: split each text into blocks of half a window, so that every window contains a full block.
2. Probe: look up the block-length word n-gram at every position of every text in the block index.
3. Extend: expand each hit to all windows that contain it, on both the index side and the probe side.
   Matching windows are merged into maximal repeated spans.

The extend step compares 128-bit hashes against all earlier documents at once. This keeps the cost linear
for a passage shared by millions of documents, where pairwise extension would be quadratic.

There is one entry per word in the corpus, so entries are shuffled as compressed packets instead of rows.
Packets are routed in as many shuffle hops as needed to keep them large at any shard count.
"""

from collections.abc import Iterable, Iterator
from enum import IntEnum
from functools import partial
from itertools import count, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.llm.batches import (
    WordRollingHash,
    to_list_array,
    sizes_to_bounds,
    flatten_lists,
    select_id_and_text,
    is_space,
    map_slices,
    mix64,
    enumerate_runs,
    to_utf8_bytes,
)
from grantscope.llm.joins import BloomFilter
from grantscope.session import materialize_table

WINDOW = 50

# A word n-gram is identified by two hashes: `key`, which also determines the shard, and `check`.
_ENTRY_DTYPE = np.dtype(
    [("key", "<u8"), ("check", "<u8"), ("doc_id", "<i8"), ("position", "<i4")]
)
_PACKET_SCHEMA = "shard int, role byte, data binary"
# Each task holds about this many index entries in memory and streams the probes against them.
_INDEX_ENTRIES_PER_SHARD = 1_000_000
_PROBE_BATCH_SIZE = 250_000
# Maximum fan-out: the number of packets that entries can be split into in one hop.
_MAX_DESTINATIONS = 1024
_BYTES_PER_WORD = 5
# Extra anchor key bits beyond what the index size requires. A collision only costs a little work in the extend step.
_SPARE_BITS = 12


class _EntryRole(IntEnum):
    """The type of entries in a packet, listed in the order a shard processes them."""

    INDEX = 0
    PROBE = 1
    INDEX_HIT = 2
    PROBE_HIT = 3


def _entries(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    positions: np.ndarray,
    checks: np.ndarray | None = None,
) -> np.ndarray:
    """Build entries sorted by key and check. The slow two-column sort runs only if two checks share a key."""
    order = np.argsort(keys)
    entries = np.zeros(len(keys), _ENTRY_DTYPE)
    entries["key"] = keys[order]
    if checks is not None:
        if len(_find_run_bounds(entries["key"], checks[order])) > len(
            _find_run_bounds(entries["key"])
        ):
            order = np.lexsort((checks, keys))
        entries["check"] = checks[order]
    entries["doc_id"], entries["position"] = doc_ids[order], positions[order]
    return entries


def _find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [values[1:] != values[:-1] for values in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def _deduplicate_by_key(
    entries: np.ndarray, reducer: np.ufunc
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's entries from the document selected by `reducer`, and the remaining entries.

    This limits skew: a slice emits a hot key for only one document.
    """
    bounds = _find_run_bounds(entries["key"], entries["check"])
    is_selected = entries["doc_id"] == np.repeat(
        reducer.reduceat(entries["doc_id"], bounds[:-1]), np.diff(bounds)
    )
    return entries.compress(is_selected), entries.compress(~is_selected)


def _get_shards_per_hop(shards: int) -> list[int]:
    """Return the number of adjacent shards that a packet covers at each hop. The last value is always 1."""
    num_hops = next(n for n in count(1) if _MAX_DESTINATIONS**n >= shards)
    fanout = next(n for n in count(1) if n**num_hops >= shards)
    return [fanout**remaining_hops for remaining_hops in reversed(range(num_hops))]


def _pack_entries(
    entries: np.ndarray, role: _EntryRole, shards: int, hop: int = 0
) -> pa.RecordBatch:
    """Compress sorted entries into packets by key range. Hits need no key and are hash-partitioned by document."""
    if role in (_EntryRole.INDEX_HIT, _EntryRole.PROBE_HIT):
        shard_ids = (mix64(entries["doc_id"].astype(np.uint64)) >> 32) * shards >> 32
        order = np.argsort(shard_ids)
        entries = entries.take(order)
        shard_ids = shard_ids[order]
        entries["key"] = entries["check"] = 0
    else:
        shard_ids = (entries["key"] >> 32) * shards >> 32
    shard_ids -= shard_ids % _get_shards_per_hop(shards)[hop]
    bounds = _find_run_bounds(shard_ids)
    byte_planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    compressor = zstandard.ZstdCompressor(level=1)
    data = [
        compressor.compress(byte_planes[:, start:end].tobytes())
        for start, end in pairwise(bounds.tolist())
    ]
    columns = {
        "shard": shard_ids[bounds[:-1]].astype(np.int32),
        "role": np.full(len(data), role, np.int8),
    }
    return pa.record_batch({**columns, "data": pa.array(data, pa.binary())})


def _unpack_entries(packets: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Decompress packets and yield their entries in chunks large enough for efficient lookups."""
    decompressor = zstandard.ZstdDecompressor()
    buffered = []
    num_buffered = 0
    for packet in packets:
        byte_planes = np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(
            _ENTRY_DTYPE.itemsize, -1
        )
        buffered.append(byte_planes.T.tobytes())
        num_buffered += byte_planes.shape[1]
        if num_buffered >= _PROBE_BATCH_SIZE:
            yield np.frombuffer(b"".join(buffered), _ENTRY_DTYPE)
            buffered, num_buffered = [], 0
    yield np.frombuffer(b"".join(buffered), _ENTRY_DTYPE)


class _ShardIndex:
    """In-memory index for one shard that tracks the largest document id to hit each key."""

    def __init__(self, entries: np.ndarray):
        self._entries = _entries(
            entries["key"], entries["doc_id"], entries["position"], entries["check"]
        )
        self._bounds = _find_run_bounds(self._entries["key"], self._entries["check"])
        self._keys, self._checks = (
            self._entries[field][self._bounds[:-1]] for field in ("key", "check")
        )
        self._earliest = np.minimum.reduceat(self._entries["doc_id"], self._bounds[:-1])
        self._latest = self._earliest.copy()

    def probe(self, probes: np.ndarray) -> np.ndarray:
        """Return the probes that match an entry from a document with a smaller id, and record the hits."""
        if not len(self._keys):
            return probes[:0]
        slot = np.searchsorted(self._keys[:-1], probes["key"])
        while True:
            same_key = self._keys[slot] == probes["key"]
            same_check = self._checks[slot] == probes["check"]
            should_advance = same_key & ~same_check & (slot < len(self._keys) - 1)
            if not should_advance.any():
                break
            slot += should_advance
        is_hit = same_key & same_check & (self._earliest[slot] < probes["doc_id"])
        np.maximum.at(self._latest, slot[is_hit], probes["doc_id"][is_hit])
        return probes.compress(is_hit)

    def hit_entries(self) -> np.ndarray:
        """Return the index entries matched by a document with a larger id."""
        return self._entries.compress(
            self._entries["doc_id"] < np.repeat(self._latest, np.diff(self._bounds))
        )


def _group_by_role(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[_EntryRole, Iterator[np.ndarray]]]:
    """Group a shard's role-sorted packets by role, yielding each role with its unpacked entries."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["role"].to_pylist(), batch["data"], strict=True)
    )
    for role, group in groupby(rows, itemgetter(0)):
        yield _EntryRole(role), _unpack_entries(data.as_py() for _, data in group)


def _group_by_document(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for role, chunks in _group_by_role(batches):
        for hits in chunks:
            hits = hits.take(np.argsort(hits["doc_id"]))
            bounds = _find_run_bounds(hits["doc_id"])
            columns = {
                "doc_id": hits["doc_id"][bounds[:-1]],
                "indexed": np.full(len(bounds) - 1, role == _EntryRole.INDEX_HIT),
                "positions": to_list_array(hits["position"].copy(), bounds),
            }
            yield pa.record_batch(columns)


def _route_to_shards(packets: DataFrame, shards: int) -> DataFrame:
    """Shuffle packets into one partition per shard, sorted by role.

    A packet covering several shards is sent to one of them, where it is combined with others and split again.
    That shard depends only on the source partition, so a retried task routes every entry the same way.
    """

    def repack(hop: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for role, chunks in _group_by_role(batches):
            yield from (
                _pack_entries(chunk.take(np.argsort(chunk["key"])), role, shards, hop)
                for chunk in chunks
            )

    def shuffle_by_shard(df: DataFrame) -> DataFrame:
        return df.repartitionById(shards, "shard").sortWithinPartitions("role")

    for hop, width in enumerate(_get_shards_per_hop(shards)[:-1], 1):
        relay_shard = F.expr(
            f"shard + pmod(hash(spark_partition_id(), shard), least({width}, {shards} - shard))"
        )
        packets = shuffle_by_shard(packets.withColumn("shard", relay_shard)).mapInArrow(
            partial(repack, hop), _PACKET_SCHEMA
        )
    return shuffle_by_shard(packets)


def _find_hits(packets: DataFrame, shards: int, *, in_index: bool) -> DataFrame:
    """Return each document's matched `probes` positions and, if `in_index` is set, its matched `anchors` positions.

    A document's hits are spread across all shards, so they are shuffled by document as packets
    and only then converted to rows.
    """

    def probe_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _ShardIndex(np.empty(0, _ENTRY_DTYPE))
        for role, chunks in _group_by_role(batches):
            if role == _EntryRole.INDEX:
                index = _ShardIndex(np.concatenate(list(chunks)))
            elif role == _EntryRole.PROBE:
                yield from (
                    _pack_entries(index.probe(chunk), _EntryRole.PROBE_HIT, shards)
                    for chunk in chunks
                )
            else:
                yield from (_pack_entries(chunk, role, shards) for chunk in chunks)
        if in_index:
            yield _pack_entries(index.hit_entries(), _EntryRole.INDEX_HIT, shards)

    hits = _route_to_shards(packets, shards).mapInArrow(probe_shard, _PACKET_SCHEMA)
    doc_hits = _route_to_shards(hits, shards).mapInArrow(
        _group_by_document, "doc_id long, indexed boolean, positions array<int>"
    )
    return doc_hits.groupBy("doc_id").agg(
        F.expr(
            "sort_array(flatten(collect_list(positions) FILTER (WHERE indexed))) AS anchors"
        ),
        F.expr(
            "sort_array(flatten(collect_list(positions) FILTER (WHERE NOT indexed))) AS probes"
        ),
    )


def _choose_shard_count(df: DataFrame, num_entries: int) -> int:
    return max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        num_entries // _INDEX_ENTRIES_PER_SHARD + 1,
    )


def _find_anchor_hits(docs: DataFrame, block_size: int) -> DataFrame:
    """Build and probe the block index. Duplicate n-grams in a slice are looked up once; the rest count as hits."""
    num_blocks = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0] // (
        _BYTES_PER_WORD * block_size
    )
    shards = _choose_shard_count(docs, num_blocks)
    unused_bits = max(64 - num_blocks.bit_length() - _SPARE_BITS, 0)

    def build_packets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hasher = WordRollingHash(batch["text"])
        doc_idx, position = enumerate_runs((hasher.sizes - block_size + 1).clip(min=0))
        keys = (
            hasher.hashes(doc_idx, position, block_size) >> unused_bits << unused_bits
        )
        probes = _entries(keys, batch["doc_id"].to_numpy()[doc_idx], position)
        index, index_hits = _deduplicate_by_key(
            probes.compress(probes["position"] % block_size == 0), np.minimum
        )
        probes, probe_hits = _deduplicate_by_key(probes, np.maximum)
        for role, entries in zip(
            _EntryRole, (index, probes, index_hits, probe_hits), strict=True
        ):
            yield _pack_entries(entries, role, shards)

    return _find_hits(
        map_slices(docs, build_packets, _PACKET_SCHEMA), shards, in_index=True
    )


def _extend_hits(
    docs_with_hits: DataFrame, shards: int, block_size: int, window: int
) -> DataFrame:
    """Extend hits to full windows. The returned `probes` are the starts of windows found in an earlier document."""

    def build_window_entries(
        batch: pa.RecordBatch, hashers: list[WordRollingHash], hits_col: str
    ) -> np.ndarray:
        positions, bounds = flatten_lists(batch[hits_col])
        window_counts = (hashers[0].sizes - window + 1).clip(min=0)
        hit_doc_idx, (doc_idx, position) = enumerate_runs(np.diff(bounds))[
            0
        ], enumerate_runs(window_counts)
        start_counts, end_counts = (
            np.bincount(
                sizes_to_bounds(window_counts)[hit_doc_idx]
                + bound.clip(0, window_counts[hit_doc_idx]),
                minlength=len(doc_idx) + 1,
            )
            for bound in (
                positions.to_numpy() - (window - block_size),
                positions.to_numpy() + 1,
            )
        )
        candidates = np.flatnonzero(np.cumsum(start_counts - end_counts))
        doc_idx, position = doc_idx[candidates], position[candidates]
        keys, checks = (hasher.hashes(doc_idx, position, window) for hasher in hashers)
        return _entries(keys, batch["doc_id"].to_numpy()[doc_idx], position, checks)

    def build_packets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        hashers = [WordRollingHash(batch["text"], seed) for seed in (0, 1)]
        index, _ = _deduplicate_by_key(
            build_window_entries(batch, hashers, "anchors"), np.minimum
        )
        probes, local_hits = _deduplicate_by_key(
            build_window_entries(batch, hashers, "probes"), np.minimum
        )
        for role, entries in (
            (_EntryRole.INDEX, index),
            (_EntryRole.PROBE, probes),
            (_EntryRole.PROBE_HIT, local_hits),
        ):
            yield _pack_entries(entries, role, shards)

    return _find_hits(
        map_slices(docs_with_hits, build_packets, _PACKET_SCHEMA),
        shards,
        in_index=False,
    )


def find_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return the documents that repeat earlier text, with maximal repeats as `spans` of word positions (start, end).

    A word is repeated if it is part of `window` consecutive words that also occur in a document with a
    smaller id. Positions are zero-based and `end` is exclusive. Repeats within one document are ignored.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    block_size = (window + 1) // 2
    hits = materialize_table(_find_anchor_hits(docs, block_size))
    num_windows = hits.selectExpr("coalesce(sum(size(anchors)), 0)").first()[0] * (
        window - block_size + 1
    )
    docs_with_hits = BloomFilter(hits, "doc_id").passed(docs).join(hits, "doc_id")
    repeats = _extend_hits(
        docs_with_hits, _choose_shard_count(docs, num_windows), block_size, window
    )
    first_windows = f"filter(probes, (start, at) -> coalesce(start - get(probes, at - 1) > {window}, true))"
    last_windows = f"filter(probes, (start, at) -> coalesce(get(probes, at + 1) - start > {window}, true))"
    span = f"named_struct('start', opening, 'end', closing + {window})"
    return repeats.selectExpr(
        "doc_id",
        f"zip_with({first_windows}, {last_windows}, (opening, closing) -> {span}) AS spans",
    )


def _remove_spans(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Remove each span's words and their trailing whitespace from the text."""
    data, bounds = to_utf8_bytes(batch["text"])
    space_mask = is_space(data)
    after_space = np.append(True, space_mask)
    after_space[bounds] = True
    word_starts = np.flatnonzero(after_space[:-1] & ~space_mask)
    word_bounds = np.searchsorted(word_starts, bounds)
    word_counts = np.diff(word_bounds)

    spans, span_bounds = flatten_lists(batch["spans"])
    doc_idx = enumerate_runs(np.diff(span_bounds))[0]
    start_word, end_word = (
        np.minimum(spans.field(name).to_numpy(), word_counts[doc_idx])
        for name in ("start", "end")
    )
    word_starts, keep_mask = np.append(word_starts, len(data)), np.ones(len(data), bool)
    start_byte, end_byte = (
        np.minimum(word_starts[word_bounds[doc_idx] + word], bounds[doc_idx + 1])
        for word in (start_word, end_word)
    )
    for byte_range in map(slice, start_byte.tolist(), end_byte.tolist()):
        keep_mask[byte_range] = False
    offsets = pa.py_buffer(bounds - sizes_to_bounds(end_byte - start_byte)[span_bounds])
    texts = pa.LargeStringArray.from_buffers(
        len(batch), offsets, pa.py_buffer(data[keep_mask])
    ).cast(batch["text"].type)
    removed_counts = np.diff(sizes_to_bounds(end_word - start_word)[span_bounds])
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": word_counts,
            "n_removed": removed_counts,
            "text": texts,
        }
    )


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_removed` and `text` for every row, with repeated spans removed from the text.

    Spans are detected on the original input by `find_repeated_spans`, and the remaining text keeps its
    formatting. Null text becomes an empty string. Rows with a null id are excluded from matching. Rows that
    share an id are treated as copies of one document: all are returned, with the same word positions removed.
    """
    docs = select_id_and_text(docs)
    spans = materialize_table(find_repeated_spans(docs, window))
    bloom_filter = BloomFilter(spans, "doc_id")
    candidate_docs = bloom_filter.passed(docs).join(spans, "doc_id", "left")
    all_docs = candidate_docs.unionByName(
        bloom_filter.rejected(docs), allowMissingColumns=True
    )
    return map_slices(
        all_docs,
        _remove_spans,
        "doc_id long, n_words long, n_removed long, text string",
    )
