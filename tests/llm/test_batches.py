import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from grantscope.llm import batches
from tests.llm.corpus import split

TEXTS = st.lists(st.text(" \t\n\x0b\x1cab é🙂", max_size=12), max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    sliced = pa.array(["skipped text", *texts])[1:]
    assert batches.to_list_array(*batches.words(sliced)).to_pylist() == [
        split(text) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 20))
def test_slices_cover_every_text_exactly_once(texts, size):
    assert [
        text
        for part in batches.iter_slices(pa.array(texts, pa.string()), size)
        for text in texts[part]
    ] == texts


def test_ngram_hash_is_independent_of_position():
    hasher = batches.WordRollingHash(pa.array(["x a b", "", "a\n b  a"]))
    first_hash, second_hash, reversed_hash = hasher.hashes(
        np.array([0, 2, 2]), np.array([1, 0, 1]), 2
    )
    assert first_hash == second_hash != reversed_hash


def test_cache_computes_each_string_once_and_stays_correct_on_overflow(monkeypatch):
    computed = []

    def compute_lengths(strings):
        computed.extend(strings)
        return pa.array(map(len, strings), pa.int32())

    cache = batches.BoundedCache(compute_lengths)
    assert cache(pa.array(["aa", "b", "aa"])).to_pylist() == [2, 1, 2]
    assert cache(pa.array(["ccc", "b"])).to_pylist() == [3, 1]
    assert computed == ["aa", "b", "ccc"]
    monkeypatch.setattr(batches, "_MEMO_BYTES", 40)
    for _ in range(2):
        assert cache(pa.array(["x" * n for n in range(30)])).to_pylist() == list(
            range(30)
        )
    assert computed.count("x" * 29) == 2
