import base64
import hashlib
import struct
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grantscope.llm import jobs
from grantscope.llm.byte_bpe import ByteCodec, decode_documents, encode_documents
from grantscope.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.results import to_multiset, create_df, rows

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"  \n\r\t.;)'1éa ▁\x85\x1c日🙂", "the", "'s", "    ", "ing"])
).map("".join)
TEXTS = st.lists(
    EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x7FF)), max_size=5
)
ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(None, "twice over")] * 2,
    (50, generate_text(0, 500_000)),
    (51, "ab" * 20_000 + " " * 999),
]


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(jobs.vocabulary_file(jobs.COUNTING_MODEL))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(model_file=jobs.vocabulary_file(jobs.COUNTING_MODEL))


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(jobs.vocabulary_file(jobs.ENCODING_RANKS))


@pytest.fixture(scope="module")
def ranked():
    lines = Path(jobs.vocabulary_file(jobs.ENCODING_RANKS)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_merges_lowest_rank_first_with_leftmost_tie_break():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}) == 1
    assert count_merges("abcd", {"bc": 3, "ab": 1, "cd": 2, "abcd": 9}) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}) == 2
    assert count_merges("", {}) == 0


def test_merging_long_word_uses_bounded_memory_per_character():
    size = 100_000
    tracemalloc.start()
    num_merges = count_merges("ab" * (size // 2), {"ab": 300, "ba": 400, "abab": 500})
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert num_merges == size * 3 // 4 and peak_bytes < 80 * size


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_counts_match_sentencepiece(counter, pieces, texts):
    assert counter.count(pa.array(texts, pa.string())).to_pylist() == [
        len(pieces.encode(text)) for text in texts
    ]


def test_counts_tokens_for_every_row(spark, counter, pieces):
    expected = [
        (doc_id, len((text or "").encode()), len(pieces.encode(text or "")))
        for doc_id, text in ROWS
    ]
    assert to_multiset(count_tokens(create_documents_df(spark, ROWS), counter)) == {
        row: expected.count(row) for row in expected
    }
    assert to_multiset(count_tokens(create_documents_df(spark, []), counter)) == {}


def test_token_count_job_flags_documents_over_limit(
    spark, small_catalog, sample_texts, pieces
):
    actual = rows(
        jobs.count_document_tokens(spark, small_catalog, limit=500),
        "doc_id",
        "n_tokens",
        "over_limit",
    )
    counts = {doc_id: len(pieces.encode(text)) for doc_id, text in sample_texts.items()}
    assert actual == {(doc_id, count, count > 500) for doc_id, count in counts.items()}


@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_token_ids_match_tiktoken_and_decode_to_original_text(codec, ranked, texts):
    ids = codec.ids(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [ranked.encode_ordinary(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_offsets_match_full_text_encoding(codec):
    texts = EDGE_CASE_TEXTS[1:-1]
    reference_tokenizer = Tokenizer.from_file(jobs.vocabulary_file("byte_bpe_50k.json"))
    actual = pa.table(codec.encode(pa.array(texts))).to_pylist()
    assert [list(zip(row["starts"], row["ends"])) for row in actual] == [
        reference_tokenizer.encode(text).offsets for text in texts
    ]


def test_encode_decode_round_trip_preserves_every_row(spark, codec):
    expected = [(doc_id, text or "") for doc_id, text in ROWS]
    decoded_df = decode_documents(
        encode_documents(create_documents_df(spark, ROWS), codec), codec
    )
    assert to_multiset(decoded_df, "doc_id", "text") == {
        row: expected.count(row) for row in expected
    }
    assert (
        to_multiset(
            decode_documents(
                encode_documents(create_documents_df(spark, []), codec), codec
            )
        )
        == {}
    )


def test_decodes_multi_token_characters_and_replaces_invalid_sequences(
    spark, codec, ranked
):
    first, second = ranked.encode_ordinary("🙂")
    records = [(1, [first, second]), (2, [first]), (3, None), (4, [-1, None, 10**6])]
    assert rows(
        decode_documents(
            create_df(spark, records, "doc_id long, ids array<int>"), codec
        )
    ) == {
        (1, "🙂".encode(), "🙂"),
        (2, ranked.decode_single_token_bytes(first), "�"),
        (3, b"", ""),
        (4, "�".encode() * 3, "�" * 3),
    }


def test_round_trip_job_hashes_token_ids_and_decoded_bytes(
    spark, small_catalog, sample_texts, ranked
):
    def compute_count_and_digests(text):
        ids = ranked.encode_ordinary(text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = {
        (doc_id, *compute_count_and_digests(text))
        for doc_id, text in sample_texts.items()
    }
    assert rows(jobs.encode_and_decode(spark, small_catalog)) == expected
