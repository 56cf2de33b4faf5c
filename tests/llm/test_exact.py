import hashlib
import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from grantscope.llm import exact, jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support.results import to_multiset

LONG = generate_text(0, 200_000)
ROWS = [
    (5, "a  b\n"),
    (3, "a\tb "),
    (4, "a b"),
    (6, "A b"),
    (7, None),
    (8, ""),
    (9, " "),
    (10, LONG + " x"),
    (11, LONG + " y"),
    (12, LONG + "\r\n\r\nx"),
    *[(13, "twice")] * 2,
    (None, "a b"),
    (None, "nameless"),
    *((doc_id, "hot") for doc_id in range(100, 130)),
]


def test_maps_every_row_to_min_id_of_its_duplicate_group(either_spark):
    assert to_multiset(
        exact.exact_duplicates(create_documents_df(either_spark, ROWS))
    ) == {
        (3, 3, 2, True): 1,
        (5, 3, 2, False): 1,
        (4, 4, 2, True): 1,
        (None, 4, 2, False): 1,
        (6, 6, 1, True): 1,
        (7, 7, 2, True): 1,
        (8, 7, 2, False): 1,
        (9, 9, 1, True): 1,
        (10, 10, 2, True): 1,
        (11, 11, 1, True): 1,
        (12, 10, 2, False): 1,
        (13, 13, 2, True): 2,
        (None, None, 1, True): 1,
        **{(doc_id, 100, 30, doc_id == 100): 1 for doc_id in range(100, 130)},
    }


def test_deduplication_keeps_one_full_row_per_text(spark):
    expected = {row for row in ROWS if row[0] in (3, 4, 6, 7, 9, 10, 11, 13, 100)} | {
        (None, "nameless")
    }
    assert to_multiset(
        exact.drop_exact_duplicates(create_documents_df(spark, ROWS))
    ) == to_multiset(create_documents_df(spark, expected))


def test_texts_with_distinct_length_or_prefix_are_rarely_fully_hashed(
    spark, monkeypatch
):
    monkeypatch.setattr(exact, "content_hash", lambda: F.lit("00"))
    docs = create_documents_df(
        spark,
        [(doc_id, generate_text(doc_id, 20)) for doc_id in range(500)]
        + [(500, generate_text(0, 20))],
    )
    num_hashed = exact.exact_duplicates(docs).agg(F.max("group_size")).first()[0]
    assert 2 <= num_hashed < 30


def test_empty_input_has_no_duplicates(spark):
    assert exact.exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_job_matches_grouping_by_full_text(spark, tmp_path):
    rng = random.Random(9)
    suffixes = (
        "".join(rng.choices("ab \t\n\xa0", k=rng.randrange(5))) for _ in range(600)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(rng.choice(["", "x" * 255, "é" * 400]) + suffix for suffix in suffixes),
    ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    create_documents_df(spark, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(jobs.find_exact_duplicates(spark, tmp_path)) == Counter(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )
