import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from grantscope.llm import jobs
from grantscope.llm.packing import (
    WindowCapacityIndex,
    WordEncoder,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.results import to_multiset, create_df, rows

CHUNK_COLUMNS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens")


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(jobs.vocabulary_file(jobs.PACKING_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(jobs.vocabulary_file(jobs.PACKING_TOKENIZER))


def reference_chunks(records, tokenizer, window_size):
    for doc_id, text in records:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for start in range(0, len(ids), window_size):
            chunk = ids[start : start + window_size]
            yield doc_id, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            ), len(ids)


def check_window_utilization(packed, window_size):
    """Assert that no window has gaps or overflows, and return the fraction of total capacity used."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        rows(packed, "sequence_id", "offset", "length")
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= window_size
        end_offsets[sequence_id] += length
    return sum(end_offsets.values()) / (window_size * len(end_offsets))


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=80)
        )
    )
)
def test_capacity_index_selects_best_fit_window(case):
    size, lengths = case
    capacity_index = WindowCapacityIndex(size)
    usage_by_window = defaultdict(int)
    for length in lengths:
        best_fit_usage = max(
            (usage for usage in usage_by_window.values() if usage + length <= size),
            default=0,
        )
        window_id, offset = capacity_index.place(length)
        assert offset == usage_by_window[window_id] == best_fit_usage
        usage_by_window[window_id] += length


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" \n ́ΣAa's1."), max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.ids(pa.array(texts, pa.string())).to_pylist() == expected


def test_packs_every_token_exactly_once_regardless_of_partitioning(
    spark, encoder, library
):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "same row")] * 2,
        (9, generate_text(9, 100_000)),
    ]
    records += [
        (doc_id, generate_text(doc_id, doc_id % 40)) for doc_id in range(10, 400)
    ]
    chunks_df = split_into_pieces(create_documents_df(spark, records), encoder, 1, 64)
    packed = pack_pieces(chunks_df, 64, pieces_per_shard=1000).toArrow()
    assert to_multiset(packed, *CHUNK_COLUMNS) == Counter(
        reference_chunks(records, library, 64)
    )
    assert check_window_utilization(packed, 64) > 0.99
    assert to_multiset(
        pack_pieces(chunks_df.repartition(5), 64, pieces_per_shard=1000)
    ) == to_multiset(packed)


def test_packs_longest_chunks_first_and_pads_unless_length_is_power_of_two(spark):
    lengths = {1: 3, 2: 7, 3: 8, 4: 5, 5: 4}
    records = [
        (doc_id, 0, length, 0, [doc_id] * length) for doc_id, length in lengths.items()
    ]
    chunks_df = create_df(
        spark,
        records,
        "doc_id long, start long, length long, ids_crc32 long, ids array<int>",
    )
    assert rows(
        assemble_sequences(pack_pieces(chunks_df, 10), 0, 10), "doc_ids", "input_ids"
    ) == {
        ((3,), (3,) * 8),
        ((2, 1), (2,) * 7 + (1,) * 3),
        ((4, 5), (4,) * 5 + (5,) * 4 + (0,)),
    }
    with pytest.raises(ValueError, match="from 1 to 7 tokens"):
        pack_pieces(chunks_df, 7)


def test_packing_job_matches_reference_with_high_utilization(
    spark, small_catalog, sample_texts, library
):
    packed = jobs.pack_documents(spark, small_catalog).toArrow()
    assert rows(packed, *CHUNK_COLUMNS) == set(
        reference_chunks(sample_texts.items(), library, 2048)
    )
    assert check_window_utilization(packed, 2048) > 0.97


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="independently"):
        WordEncoder(jobs.vocabulary_file("byte_bpe_50k.json"))


def test_empty_input_returns_no_sequences(spark):
    assert jobs.packing_plan(create_documents_df(spark, [])).count() == 0
