"""Array helpers for operators that process Arrow batches on executors.

Variable-length data, such as the words of each text, is stored as a flat array plus an offsets array
called `bounds`: the items of text `i` are at `bounds[i]:bounds[i + 1]`.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_SIZE = 2**21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_MEMO_BYTES = 24 * 2**20
# Any odd number works as the base of the rolling hash. This is 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


class _PickleWithCode:
    """Wrapper that serializes a value with cloudpickle, since a plain broadcast would omit its class's code."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model, such as a vocabulary. Each worker loads it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleWithCode(model))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about `size` bytes or list elements to limit memory use. Values are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = sizes_to_bounds(length_fn(values).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
    )


def _limit_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at two slices unless a limit is set. The JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_SIZE)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    *,
    by: str = "text",
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply `work` to each Arrow batch in slices, as computed by `iter_slices` on the column `by`."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[by], size):
                yield from work(batch[row_slice])
            _release_memory()

    _limit_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession,
    work: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `work` to slices of a text column. `work` is broadcast with its model."""
    broadcast_fn = broadcast_model(spark, work)

    @F.arrow_udf(returns)
    def text_udf(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [
                broadcast_fn.value(texts[row_slice])
                for row_slice in iter_slices(texts, size)
            ]
        )
        _release_memory()
        return results

    _limit_batches(spark)
    return text_udf


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` with nulls replaced by empty strings."""
    return docs.selectExpr("bigint(doc_id) AS doc_id", "coalesce(text, '') AS text")


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive runs to cumulative offsets starting at 0."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's run index and position within that run, given the sizes of consecutive runs."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_bounds(sizes)[run_indices],
    )


def to_list_array(items: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat items and their bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into items and bounds, treating null lists as empty."""
    return lists.flatten(), sizes_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_fragments(
    texts: pa.Array, cuts: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments and return them with bounds. `cuts` flags the adjacent byte pairs to split between."""
    data, bounds = to_utf8_bytes(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = cuts(data)
    is_start[bounds] = True
    offsets = np.flatnonzero(is_start)
    fragments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return fragments, np.searchsorted(offsets, bounds)


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the non-empty words and their bounds."""
    tokens, bounds = flatten_lists(pc.ascii_split_whitespace(texts))
    is_empty = pc.binary_length(tokens).to_numpy() == 0
    return tokens.filter(~is_empty), bounds - np.searchsorted(
        np.flatnonzero(is_empty), bounds
    )


class WordRollingHash:
    """A 64-bit rolling hash over words that hashes any word n-gram in constant time.

    `seed` changes both the word hashes and the polynomial base, so two seeds give a 128-bit hash.
    """

    def __init__(self, texts: pa.Array, seed: int = 0):
        tokens, self._bounds = words(texts)
        self.sizes = np.diff(self._bounds)
        encoded = tokens.cast(pa.large_binary()).dictionary_encode()
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(False),
                repeat(seed),
            ),
            np.uint64,
        )
        base = pow(_HASH_BASE, 2 * seed + 1, 2**64)
        powers = np.cumprod(np.full(len(tokens), base, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(tokens), pow(base, -1, 2**64), np.uint64)
        )
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(hashes[encoded.indices.to_numpy()] * powers, out=self._sums[1:])

    def hashes(
        self, text: np.ndarray, position: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Hash the n-grams of `length` words that start at `position` in the texts indexed by `text`."""
        start = self._bounds[text] + position
        return mix64(
            (self._sums[start + length] - self._sums[start]) * self._inverses[start]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that each output bit depends on all input bits."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


class BoundedCache:
    """A memory-bounded cache of `compute` results by string, effective because a few words make up most of any text."""

    def __init__(self, compute: Callable[[list[str]], pa.Array]):
        self._compute = compute
        self._keys = pa.array([], pa.large_string())
        self._values = compute([])

    def __call__(self, strings: pa.Array) -> pa.Array:
        encoded = strings.cast(pa.large_string()).dictionary_encode()
        cache_indices = np.full(len(encoded.dictionary), -1)
        dict_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        missing_keys = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._keys) + np.arange(
            len(missing_keys)
        )
        self._values = pa.concat_arrays(
            [self._values, self._compute(missing_keys.to_numpy(False).tolist())]
        )
        self._keys = pa.concat_arrays([self._keys, missing_keys])
        results = self._values.take(cache_indices).take(encoded.indices)
        while len(self._keys) and self._keys.nbytes + self._values.nbytes > _MEMO_BYTES:
            # Evict the newest entries, since frequent strings tend to be seen first.
            num_retained = len(self._keys) * 3 // 4
            self._keys, self._values = (
                self._keys[:num_retained],
                self._values[:num_retained],
            )
        return results
