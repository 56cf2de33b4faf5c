import random

import numpy as np
import pytest

from grantscope.llm import substrings
from grantscope.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, split
from tests.support.results import to_multiset, rows


def reference_substring_dedup(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words = split(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        seen.update(ngrams)
        yield doc_id, len(words), len(removed_positions), tuple(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def run_substring_dedup(spark, texts, window):
    result_rows = rows(
        remove_repeated_spans(create_documents_df(spark, texts.items()), window)
    )
    return {(*counts, tuple(split(text))) for *counts, text in result_rows}


@pytest.mark.parametrize("window", [1, 7, 10])
def test_dedup_matches_reference_on_dense_random_repeats(spark, window):
    texts = {i * 7 % 80 - 9: generate_text(i, i % 45, vocabulary=2) for i in range(80)}
    assert run_substring_dedup(spark, texts, window) == set(
        reference_substring_dedup(texts, window)
    )


def test_dedup_matches_reference_across_passage_lengths_and_alignments(spark):
    rng = random.Random(1)
    passage = split(generate_text(0, 400))
    texts = dict(enumerate(EDGE_CASE_TEXTS, 500))
    for doc_id in range(120):
        start = rng.randrange(350)
        excerpt = " ".join(
            passage[start : start + rng.choice([24, 25, 49, 50, 51, 74, 90])]
        )
        texts[doc_id] = (
            f"{generate_text(1000 + doc_id, doc_id % 30)}\n{excerpt} {generate_text(2000 + doc_id, doc_id % 3)}"
        )
    assert run_substring_dedup(spark, texts, 50) == set(
        reference_substring_dedup(texts, 50)
    )


def test_repeated_spans_are_maximal_and_exclude_same_document_matches(spark):
    texts = ["a b c d e f", "x y z x y z", "q a b c d e q x y z a b c q b c"]
    assert rows(
        find_repeated_spans(create_documents_df(spark, enumerate(texts)), 3)
    ) == {(2, ((1, 6), (7, 13)))}


def test_preserves_whitespace_and_handles_edge_case_rows(spark):
    passage = generate_text(0, 50)
    long_text = generate_text(1, 600_000)
    records = [
        (1, f"{passage} {long_text}"),
        *[(2, f" é\n\n{passage}\n\nend\t")] * 2,
        (None, passage),
        (3, None),
        (4, f"{long_text} tail"),
    ]
    assert to_multiset(remove_repeated_spans(create_documents_df(spark, records))) == {
        (1, 600_050, 0, records[0][1]): 1,
        (2, 52, 50, " é\n\nend\t"): 2,
        (None, 50, 0, passage): 1,
        (3, 0, 0, ""): 1,
        (4, 600_001, 600_000, "tail"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, {}, 50) == set()


@pytest.mark.parametrize("step", [1, -1000, 2**33])
def test_probe_hits_are_balanced_across_shards_for_any_id_spacing(step):
    num_docs, num_shards = 8000, 8
    ids = np.arange(num_docs).repeat(2) * step
    hits = substrings._entries(
        np.arange(2 * num_docs, dtype=np.uint64), ids, np.tile([3, 7], num_docs)
    )
    batches = substrings._pack_entries(
        hits, substrings._EntryRole.PROBE_HIT, num_shards
    )
    assert batches["shard"].to_pylist() == list(range(num_shards))
    ids_by_shard = [
        np.concatenate(list(substrings._unpack_entries([data])))["doc_id"]
        for data in batches["data"].to_pylist()
    ]
    assert sorted(np.concatenate(ids_by_shard)) == sorted(ids)
    docs_per_shard = [len(set(shard_ids)) for shard_ids in ids_by_shard]
    assert (
        sum(docs_per_shard) == num_docs
        and max(docs_per_shard) < 1.2 * num_docs / num_shards
    )


def test_multi_hop_shuffle_delivers_all_entries(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_MAX_DESTINATIONS", 3)
    assert substrings._get_shards_per_hop(8) == [
        3,
        1,
    ] and substrings._get_shards_per_hop(10) == [9, 3, 1]
    texts = {i * 7 % 80 - 9: generate_text(i, i % 45, vocabulary=2) for i in range(80)}
    assert run_substring_dedup(spark, texts, 9) == set(
        reference_substring_dedup(texts, 9)
    )


def test_batch_count_and_size_per_hop_stay_bounded_at_100_tb_scale():
    num_words = 350_000
    num_shards = 800_000
    rng = np.random.default_rng(1)
    doc_ids, positions = np.divmod(np.arange(num_words), 500)

    def pack_random_entries(target_shards, total_shards, hop):
        keys = (
            rng.integers(
                2**52 * target_shards // total_shards, size=num_words, dtype=np.uint64
            )
            << 12
        )
        return substrings._pack_entries(
            substrings._entries(keys, doc_ids, positions),
            substrings._EntryRole.PROBE,
            total_shards,
            hop,
        )

    shards_per_hop = substrings._get_shards_per_hop(num_shards)
    small_corpus_batches = pack_random_entries(64, 64, 0)
    assert len(shards_per_hop) == 2
    for hop, target_shards in enumerate([num_shards, shards_per_hop[0]]):
        batches = pack_random_entries(target_shards, num_shards, hop)
        assert 800 < len(batches) <= 1024
        assert batches.nbytes < 1.2 * small_corpus_batches.nbytes


def test_partial_hash_collisions_do_not_match():
    def make_entries(*records):
        keys, check_hashes, doc_ids = np.array(records, np.uint64).T
        return substrings._entries(keys, doc_ids, np.zeros(len(records)), check_hashes)

    index_entries = make_entries((7, 1, 1), (7, 2, 2), (7, 1, 3), (9, 1, 4))
    assert sorted(
        substrings._deduplicate_by_key(index_entries, np.minimum)[0]["doc_id"]
    ) == [1, 2, 4]
    probes = make_entries(
        (7, 1, 10), (7, 2, 11), (7, 3, 12), (7, 2, 2), (8, 1, 13), (9, 2, 14)
    )
    assert sorted(substrings._ShardIndex(index_entries).probe(probes)["doc_id"]) == [
        10,
        11,
    ]
