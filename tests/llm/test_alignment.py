"""Test alignment against a reference that tokenizes whole texts with both libraries and aligns them byte by byte."""

import hashlib
import tracemalloc
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from grantscope.llm import jobs
from grantscope.llm.alignment import Aligner, CorpusLinks, align_documents
from grantscope.llm.byte_bpe import byte_characters
from grantscope.llm.spelling import ByteLevelEncoder, SentencePieceEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.results import to_multiset, rows

FILE_A, FILE_B = map(jobs.vocabulary_file, jobs.ALIGNED_TOKENIZERS)
LIBRARY_A = Tokenizer.from_file(FILE_A)
LIBRARY_B = SentencePieceProcessor(model_file=FILE_B)
LIBRARY_A.encode_special_tokens = True
CHAR_TO_BYTE = {character: byte for byte, character in enumerate(byte_characters())}

TEXTS = [
    *EDGE_CASE_TEXTS,
    "日本語 🙂 é",
    "ab" * 3000,
    " " * 700,
    generate_text(1, 20_000),
    *(generate_text(n, 40, 60) for n in range(30)),
]
ROWS = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(ByteLevelEncoder(FILE_A), SentencePieceEncoder(FILE_B))


def piece_bytes(number):
    piece = LIBRARY_B.id_to_piece(number)
    return (
        bytes([int(piece[3:5], 16)])
        if LIBRARY_B.is_byte(number)
        else piece.replace("▁", " ").encode()
    )


@cache
def plain_alignment(text):
    """Return both tokenizers' token IDs, plus each link's two token positions and group boundary flag."""
    encoding_a = LIBRARY_A.encode(f" {text}", add_special_tokens=False)
    ids_b = LIBRARY_B.encode(text or "")
    token_bytes = [
        bytes(map(CHAR_TO_BYTE.get, token)) for token in encoding_a.tokens
    ], list(map(piece_bytes, ids_b))
    if not text or any(
        b"".join(tokens) != f" {text}".encode() for tokens in token_bytes
    ):
        return (), (), (), (), ()
    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token] for tokens in token_bytes
    )
    links = set(zip(*byte_to_token, strict=True))
    flagged_links = [
        (a, b, (a + 1, b) not in links and (a, b + 1) not in links)
        for a, b in sorted(links)
    ]
    return tuple(encoding_a.ids), tuple(ids_b), *zip(*flagged_links, strict=True)


def reference_token_pairs(text):
    ids_a, ids_b, link_a, link_b, _ = plain_alignment(text)
    return [(ids_a[a], ids_b[b]) for a, b in zip(link_a, link_b, strict=True)]


def reference_pair_counts(records):
    counts = Counter(
        pair for _, text in records for pair in reference_token_pairs(text)
    )
    max_counts = Counter()
    for (_, b), count in counts.items():
        max_counts[b] = max(max_counts[b], count)
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_report(records):
    counts = reference_pair_counts(records)
    for doc_id, text in records:
        ids_a, ids_b, *links = plain_alignment(text)
        groups, start_a, start_b = [], 0, 0
        for a, b, is_boundary in zip(*links, strict=True):
            if is_boundary:
                group_ids = ids_a[start_a : a + 1], ids_b[start_b : b + 1]
                groups.append("|".join(",".join(map(str, ids)) for ids in group_ids))
                start_a, start_b = a + 1, b + 1
        pair_stats = [counts[pair] for pair in reference_token_pairs(text)]
        sums = sum(is_best for _, is_best in pair_stats), sum(
            count for count, _ in pair_stats
        )
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield doc_id, len(ids_a), len(ids_b), len(groups), len(
            pair_stats
        ), *sums, digest


FRAGMENTS = st.sampled_from(
    [
        *" \n\t\r.,'aZ9é×\x85\xa0 \x1c▁語🙂",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<s>",
    ]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=12).map("".join), max_size=6
    )
)
def test_batch_alignment_matches_per_text_reference(aligner, texts):
    actual = pa.table(aligner.align(pa.array(texts, pa.string())).lists())
    assert [tuple(map(tuple, row.values())) for row in actual.to_pylist()] == list(
        map(plain_alignment, texts)
    )


@pytest.fixture(scope="module")
def short_passages(aligner):
    return Aligner(aligner.a, aligner.b, passage_size=5)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join), max_size=4
    )
)
def test_chunked_summaries_match_whole_text_reference(short_passages, texts):
    digest_fns = {
        "digest": lambda parts: (
            hashlib.sha256(b"".join(parts)).hexdigest() if parts else ""
        )
    }
    actual = pa.table(
        short_passages.summaries(pa.array(texts, pa.string()), digest_fns)
    )
    expected = [
        (*row[1:5], row[-1]) for row in reference_report(list(enumerate(texts)))
    ]
    assert [
        tuple(row.values()) for row in actual.drop_columns("pairs").to_pylist()
    ] == expected
    for text, packed in zip(texts, actual["pairs"].to_pylist(), strict=True):
        pairs = np.frombuffer(packed, short_passages.pair_type).tolist()
        assert [
            divmod(pair, len(short_passages.b)) for pair in pairs
        ] == reference_token_pairs(text)


def test_peak_memory_for_long_text_is_bounded_by_output_size(aligner):
    texts = pa.array([" ".join([generate_text(1, 20_000)] * 120)])
    tracemalloc.start()
    pairs = aligner.summaries(texts, {})["pairs"]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert texts.nbytes > 10_000_000
    assert peak < 2 * pairs.nbytes + 30_000_000


def test_scores_text_with_millions_of_links_without_truncation(spark, aligner):
    records = [(1, generate_text(1, 2000)), (2, generate_text(2, 2000))]
    repeats = 400
    links = CorpusLinks(
        create_documents_df(
            spark, [(doc_id, " ".join([text] * repeats)) for doc_id, text in records]
        ),
        aligner,
    )
    expected = {
        (row[0], *(size * repeats for size in row[1:6]), row[6] * repeats**2)
        for row in reference_report(records)
    }
    assert rows(links.scores(1000)) == expected
    assert min(n_links for *_, n_links, _, _ in expected) > 2**20


def test_returns_tokens_links_and_boundaries_for_every_row(spark, aligner):
    expected = Counter((doc_id, *plain_alignment(text)) for doc_id, text in ROWS)
    assert (
        to_multiset(align_documents(create_documents_df(spark, ROWS), aligner))
        == expected
    )


def test_text_that_does_not_round_trip_has_no_tokens(aligner):
    assert aligner.align(pa.array(["a▁b", "a b", ""])).sizes()["n_links"].tolist() == [
        0,
        2,
        0,
    ]


def test_scores_are_independent_of_broadcast_limit(spark, aligner):
    links = CorpusLinks(create_documents_df(spark, ROWS), aligner)
    assert rows(links.id_pairs()) == {
        (*pair, *stats) for pair, stats in reference_pair_counts(ROWS).items()
    }
    assert 0 < len(links._frequent_pairs(100)) <= 100
    for limit in (0, 100, 10**6):
        assert to_multiset(links.scores(limit)) == Counter(
            row[:-1] for row in reference_report(ROWS)
        )


@pytest.mark.parametrize("empty", [False, True])
def test_job_reports_sizes_counts_and_digests(spark, tmp_path, sample_texts, empty):
    records = [] if empty else [*ROWS, *sample_texts.items()]
    create_documents_df(spark, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = jobs.align_tokenizers(spark, tmp_path)
    assert actual.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert to_multiset(actual) == Counter(reference_report(records))


def test_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="changes its input"):
        ByteLevelEncoder(jobs.vocabulary_file(jobs.PACKING_TOKENIZER))
