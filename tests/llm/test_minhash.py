import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from grantscope.llm import jobs, minhash
from grantscope.llm.stars import find_connected_components
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, split
from tests.support.results import to_multiset, create_df, rows


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split(text)]
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    return {
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    }


def mutate_text(text, seed, num_edits):
    words, rng = split(text), random.Random(seed)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts():
    """Return texts above, below and at the similarity threshold, a near-duplicate chain, exact duplicates and edge cases."""
    chain_words = split(generate_text(2, 400))
    boundary_text = "a b c d e f g h i j k"
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(mutate_text(generate_text(1, 100), seed, seed % 14) for seed in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            boundary_text,
            boundary_text[:-4].upper(),
            "É x",
            "é x",
            "one two",
            "two one",
        ),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -5))


def test_duplicate_groups_match_all_pairs_comparison(either_spark, tangled_texts):
    actual = minhash.near_duplicates(
        create_documents_df(either_spark, tangled_texts.items()),
        minhash.MinHashConfig(2),
    )
    assert rows(actual) == reference_duplicate_groups(tangled_texts, 2)


def test_second_pass_finds_duplicates_missed_by_hub_pairs(
    spark, tangled_texts, monkeypatch
):
    original_hub_pairs = minhash._hub_pairs
    monkeypatch.setattr(
        minhash,
        "_hub_pairs",
        lambda *args: original_hub_pairs(*args).filter("a % 3 = 0"),
    )
    actual = minhash.near_duplicates(
        create_documents_df(spark, tangled_texts.items()), minhash.MinHashConfig(2)
    )
    assert rows(actual) == reference_duplicate_groups(tangled_texts, 2)


def test_near_duplicates_job_matches_reference(spark, small_catalog, sample_texts):
    assert rows(
        jobs.find_near_duplicates(spark, small_catalog)
    ) == reference_duplicate_groups(sample_texts, 2)


def test_keeps_one_document_per_group_and_preserves_edge_case_rows(spark):
    long_text = generate_text(3, 300_000)
    text = generate_text(4, 99)
    retained = [
        (1, long_text),
        *[(2, text)] * 2,
        (None, text),
        (5, None),
        (6, ""),
        (7, mutate_text(text, 1, 9)),
    ]
    dropped = [(3, mutate_text(long_text, 1, 900)), *[(4, mutate_text(text, 2, 1))] * 2]
    assert to_multiset(
        minhash.drop_near_duplicates(create_documents_df(spark, retained + dropped))
    ) == to_multiset(create_documents_df(spark, retained))


def test_empty_input_returns_no_groups(spark):
    assert minhash.near_duplicates(create_documents_df(spark, [])).count() == 0


def test_signature_agreement_estimates_jaccard_similarity():
    config = minhash.MinHashConfig(1)
    word_lists = [[f"{seed}:{i}" for i in range(100)] for seed in range(200)]
    signatures = config.minima(
        *config.shingles(
            pa.array(
                [" ".join(words[start:]) for words in word_lists for start in (0, 20)]
            )
        )
    )
    agreement = np.mean(signatures[::2] == signatures[1::2], axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / config.hashes) ** 0.5, rel=0.2)
    assert config.band_rows == 6


def test_rejects_threshold_too_low_for_hash_count():
    with pytest.raises(ValueError, match="more hashes"):
        minhash.MinHashConfig(threshold=0.01)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(999, i) for i in range(900, 960)]
        + [(-1, -1), (3, 2)]
    )
    edges += [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows(find_connected_components(create_df(spark, edges, "a long, b long")))
    assert actual == {(node, root) for node, root in expected.items() if node != root}


def test_candidate_pairs_scale_linearly_for_pages_sharing_a_template(
    spark, monkeypatch
):
    original_fan_out = minhash.fan_out
    pair_counts = []

    def fan_out_spy(*args):
        pairs = original_fan_out(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(minhash, "fan_out", fan_out_spy)
    monkeypatch.setattr(
        minhash,
        "_hub_pairs",
        lambda members, *_: members.selectExpr("node a", "node b").limit(0),
    )
    for size in (500, 2000):
        # Two pages with 15 unique words each fall just below the threshold. Every tenth page has a true near-duplicate.
        pages = {
            i: f"{generate_text(0, 100)} {generate_text(i + 1, 15 + i % 4 * 15, 10**9)}"
            for i in range(size)
        }
        duplicates = {size + i: f"{pages[i]} more" for i in range(0, size, 10)}
        actual = minhash.near_duplicates(
            create_documents_df(spark, (pages | duplicates).items()),
            minhash.MinHashConfig(2),
        )
        assert rows(actual, "doc_id", "component_id") == {
            (doc_id, doc_id % size) for doc_id in pages | duplicates
        }
    assert 0 < pair_counts[1] < 5 * pair_counts[0] < 5 * 10 * 500
