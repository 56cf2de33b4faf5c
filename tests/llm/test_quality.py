import random
from collections import Counter, defaultdict
from statistics import fmean, pvariance

import pytest

from grantscope.llm import jobs, quality
from grantscope.llm.quality import (
    fit_beta_prior,
    evaluate_documents,
    compute_quality_metrics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text, split
from tests.support.results import to_multiset, create_df, get_physical_plan, rows

SCHEMA = "doc_id long, text string, source string"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_text_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c x a b c",
        "a a a a",
        "x#\nx#\n \n \nx#\r\n<y>|",
        *(generate_text(seed, 40, vocabulary=4) for seed in range(20)),
        generate_text(1, 200_000, vocabulary=70),
    ]
    assert reference_text_counts("a b c x a b c") == (7, 7, 0, 0, 6)
    actual = compute_quality_metrics(
        create_documents_df(
            spark, [(i, text, "a") for i, text in enumerate(texts)], SCHEMA
        )
    )
    assert rows(actual, "doc_id", *COUNT_COLUMNS) == {
        (i, *reference_text_counts(text)) for i, text in enumerate(texts)
    }


def test_blocked_host_drops_passing_documents_but_single_failure_does_not_block(
    either_spark,
):
    valid_text, records = generate_text(0, 50), []
    for host in range(8):
        records += [(valid_text, f"ok{host}.example")] * 19 + [
            ("short", f"ok{host}.example")
        ]
    records += [("spam " * 60, "https://user@WWW.Spam.example:8080/a?b")] * 29 + [
        (valid_text, "spam.example")
    ]
    records += [
        ("short", "new.example"),
        (valid_text, None),
        *[(None, None), ("", " ")] * 9,
    ]
    evaluated = evaluate_documents(
        create_documents_df(
            either_spark, [(i, *row) for i, row in enumerate(records)], SCHEMA
        )
    ).toArrow()
    outcome_counts = to_multiset(evaluated, "host", "failed", "host_blocked", "kept")
    assert outcome_counts[("spam.example", False, True, False)] == 1
    assert outcome_counts[("spam.example", True, True, False)] == 29
    assert outcome_counts[("new.example", True, False, False)] == 1
    assert outcome_counts[("ok0.example", False, False, True)] == 19
    assert outcome_counts[(None, False, False, True)] == 1
    assert evaluated.num_rows == len(records)


def test_rules_pass_at_threshold_and_apply_to_duplicate_rows_with_null_ids(spark):
    repeated_text = " ".join([generate_text(1, 13)] * 2)
    records = [
        (1, generate_text(0, 50), "a"),
        (2, generate_text(0, 49), "b"),
        (3, f"{repeated_text} {generate_text(2, 26)}", "c"),
        (4, f"{repeated_text} {generate_text(2, 25)}", "d"),
        (5, generate_text(0, 52) + "#" * 13, "e"),
        (6, generate_text(0, 52) + "#" * 14, "f"),
        (7, generate_text(0, 50) + "\nx" * 3, "g"),
        (8, generate_text(0, 50) + "\nx" * 4, "h"),
        *[(None, generate_text(0, 50), "a")] * 2,
    ]
    evaluated_df = evaluate_documents(create_documents_df(spark, records, SCHEMA))
    assert to_multiset(evaluated_df, "doc_id", "kept") == {
        (None, True): 2,
        **{(i, i % 2 == 1): 1 for i in range(1, 9)},
    }
    assert "Python" not in get_physical_plan(evaluated_df)


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng, hosts = random.Random(1), []
    for size in [rng.choice([3, 10, 80]) for _ in range(4000)]:
        rate = rng.betavariate(2, 8)
        hosts.append((size, sum(rng.random() < rate for _ in range(size))))
    assert fit_beta_prior(
        create_df(spark, hosts, "size long, failures long")
    ) == pytest.approx((2, 8), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(create_documents_df(spark, [], SCHEMA)).count() == 0


def test_quality_metrics_are_independent_of_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(quality, "_CHUNK_CHARS", 3)
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a", "bb", "🙂", "#", " ", " ", "\n", "\r"], k=size))
        for size in range(150)
    ]
    actual = compute_quality_metrics(
        create_documents_df(
            spark, [(i, text, "a") for i, text in enumerate(texts)], SCHEMA
        )
    )
    assert rows(actual, "doc_id", *COUNT_COLUMNS) == {
        (i, *reference_text_counts(text)) for i, text in enumerate(texts)
    }


def test_hosts_without_failures_are_not_blocked_in_low_quality_corpus(spark):
    records = [
        (i, "short" if i < 550 else generate_text(0, 50), f"host{i}")
        for i in range(1000)
    ]
    evaluated_df = evaluate_documents(create_documents_df(spark, records, SCHEMA))
    assert rows(evaluated_df.filter("kept"), "doc_id") == {
        (i,) for i in range(550, 1000)
    }


def reference_quality_results(records):
    doc_results = []
    failures_by_host = defaultdict(list)
    for doc_id, text, host in records:
        n_words, _, n_symbols, n_dup_lines, n_repeat_words = counts = (
            reference_text_counts(text)
        )
        n_lines = sum(bool(split(line)) for line in (text or "").split("\n"))
        base_failed = n_words < 50 or 2 * n_repeat_words > n_words
        failed = base_failed or 4 * n_symbols > n_words or 2 * n_dup_lines > n_lines
        doc_results.append((doc_id, counts, base_failed, failed, host))
        failures_by_host[host].append(failed)
    del failures_by_host[None]
    rates = [fmean(failures) for failures in failures_by_host.values()]
    mean = fmean(rates)
    mean_inverse_size = fmean(
        1 / len(failures) for failures in failures_by_host.values()
    )
    prior_weight = max(
        (1 - mean_inverse_size)
        / (pvariance(rates) / (mean * (1 - mean)) - mean_inverse_size)
        - 1,
        2,
    )
    smoothed_rates = {
        host: (sum(failures) + mean * prior_weight) / (len(failures) + prior_weight)
        for host, failures in failures_by_host.items()
    }
    blocked_hosts = {
        host
        for host, rate in smoothed_rates.items()
        if rate > 0.5 and fmean(failures_by_host[host]) > 0.5
    }
    for doc_id, counts, base_failed, failed, host in doc_results:
        yield doc_id, *counts, base_failed, not failed and host not in blocked_hosts, host in blocked_hosts


def test_quality_job_document_and_host_results_match_reference(spark, tmp_path):
    rng, low_quality_texts, records = (
        random.Random(6),
        [*EDGE_CASE_TEXTS, "spam " * 60, generate_text(1, 50) + "#" * 20],
        [],
    )
    for host in [None, *(f"host{i}" for i in range(80))]:
        rate = rng.betavariate(1.5, 3)
        for _ in range(rng.choice([1, 2, 5, 30])):
            records.append(
                (
                    len(records),
                    (
                        rng.choice(low_quality_texts)
                        if rng.random() < rate
                        else generate_text(len(records), 55)
                    ),
                    host,
                )
            )
    records += [records[-1], (None, *records[-2][1:])]
    create_documents_df(spark, records, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = Counter(reference_quality_results(records))
    actual = jobs.judge_quality(spark, tmp_path)
    assert (
        to_multiset(
            actual, "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "host_blocked"
        )
        == expected
    )
    assert any(row[-3:] == (False, False, True) for row in expected)
