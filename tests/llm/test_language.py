import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.llm import jobs, language
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support.results import to_multiset, rows

SCHEMA = "doc_id long, text string, lang string"
LABELLED_ROWS = [
    (
        1,
        "the weather is nice and the children are playing with their friends in the garden",
        "en",
    ),
    (
        2,
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
        "de",
    ),
    (3, "погода хорошая и дети играют со своими друзьями в саду", "ru"),
    (4, None, "fr"),
    (5, "without a label", None),
]


def plain_profile(text, dimensions=64):
    profile = np.zeros(dimensions)
    for word in re.findall(r"[^\W\d_]+", (text or "").lower()):
        vectors = language.build_letter_vectors(
            np.array([0, *map(ord, word), 0]), dimensions
        )
        for first, second, third in zip(vectors, vectors[1:], vectors[2:]):
            profile += np.roll(first, 2) * np.roll(second, 1) * third
    return profile


def test_profile_is_sum_of_trigram_hypervectors(monkeypatch):
    monkeypatch.setattr(language, "_LETTERS_AT_ONCE", 7)
    monkeypatch.setattr(language, "_GRAMS_AT_ONCE", 3)
    texts = ["", "A banana, 12 Bananas!", "...", "é", "日本語 ok", " 1 "]
    assert np.array_equal(
        language.build_text_profiles(texts, np.arange(len(texts)), 64),
        list(map(plain_profile, texts)),
    )


def test_classifies_held_out_documents_accurately(spark, medium_catalog):
    predictions = jobs.predict_languages(spark, medium_catalog).join(
        jobs.read_table(spark, medium_catalog), "doc_id"
    )
    count, accuracy = (
        predictions.filter("held_out")
        .selectExpr("count(*)", "avg(int(lang_pred = lang))")
        .first()
    )
    assert count > 250 and accuracy > 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    label_expr = "if(crc32(string(id)) % 3 = 1, 'a', 'b') AS lang"
    docs = spark.range(30).selectExpr("id AS doc_id", "'word' AS text", label_expr)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert set(
        to_multiset(jobs.predict_languages(spark, tmp_path), "held_out", "lang_pred")
    ) == {(True, "b"), (False, "b")}


def test_classifies_edge_case_texts_and_filters_out_unknown_languages(spark):
    model = language.train_language_model(
        create_documents_df(spark, LABELLED_ROWS, SCHEMA)
    )
    assert model.languages == ("de", "en", "ru")
    known = [
        *[(1, "THE CHILDREN", "de")] * 2,
        (None, "die Kinder " * 200_000, None),
        (2, "дети в саду", None),
    ]
    unknown = [
        (3, None, "en"),
        (4, "", "en"),
        (5, "12 ² !? 🙂", "en"),
        (6, "未知の文字です", "en"),
    ]
    docs = create_documents_df(spark, known + unknown, SCHEMA)
    predictions = language.identify_languages(docs, model).filter("NOT doc_id <=> 6")
    assert to_multiset(
        predictions.select("doc_id", "lang_pred", F.col("score") > 0)
    ) == {
        (1, "en", True): 2,
        (None, "de", True): 1,
        (2, "ru", True): 1,
        **{(doc_id, "und", False): 1 for doc_id in (3, 4, 5)},
    }
    assert to_multiset(language.filter_by_language(docs, model)) == to_multiset(
        create_documents_df(spark, known, SCHEMA)
    )
    assert rows(language.filter_by_language(docs, model, ["ru"]), "doc_id") == {(2,)}


def test_breaks_ties_by_label_order(spark):
    docs = create_documents_df(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], SCHEMA
    )
    assert rows(
        language.identify_languages(docs, language.train_language_model(docs))
    ) == {(1, "aa", 1.0), (2, "aa", 1.0)}


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    empty_df = create_documents_df(spark, [], SCHEMA)
    docs = create_documents_df(spark, LABELLED_ROWS, SCHEMA)
    model = language.train_language_model(empty_df)
    assert language.identify_languages(empty_df, model).count() == 0
    assert to_multiset(
        language.identify_languages(docs, model), "lang_pred", "score"
    ) == {("und", 0.0): 5}
    assert language.filter_by_language(docs, model).count() == 4


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(ValueError, match="language label"):
        language.train_language_model(
            spark.range(3000).selectExpr("'text' AS text", "id AS lang")
        )


def test_label_limit_can_be_disabled(spark):
    docs = spark.range(3000).selectExpr("'text' AS text", "id AS lang")
    assert (
        len(language.train_language_model(docs, 64, max_languages=None).languages)
        == 3000
    )


def test_job_matches_reference_implementation(spark, tmp_path):
    rng = random.Random(7)
    alphabets = {"x": "abc ", "y": "bcd ", "z": "cdé ", None: "ade "}
    labels = rng.choices(list(alphabets), k=90)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(alphabets[lang], k=12))
            for lang in labels[len(EDGE_CASE_TEXTS) :]
        ),
    ]
    records = list(zip(range(90), texts, labels, strict=True))
    create_documents_df(spark, records, SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(90)]
    vectors = [plain_profile(text, language.DIMENSIONS) for text in texts]
    prototypes = {
        lang: sum(
            vectors[i] for i, _, label in records if label == lang and not held_out[i]
        )
        for lang in "xyz"
    }
    actual = {
        doc_id: rest for doc_id, *rest in rows(jobs.predict_languages(spark, tmp_path))
    }
    assert len(actual) == 90
    for doc_id, vector in enumerate(vectors):
        norm = np.linalg.norm(vector)
        cosines = {
            lang: vector @ prototype / norm / np.linalg.norm(prototype)
            for lang, prototype in prototypes.items()
            if norm
        }
        nearest = max(cosines, key=cosines.get, default="und")
        score = max([0, *cosines.values()])
        assert actual[doc_id] == [
            held_out[doc_id],
            nearest,
            pytest.approx(score, abs=1e-8),
        ]
