import corpus_pipeline
from grantscope.session import materialize_table
from tests.llm.corpus import create_documents_df, generate_text
from tests.support.results import to_multiset, rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    # The email address is synthetic.
    texts = [
        (1, generate_text(1, 200)),
        (2, generate_text(1, 200).replace(" ", "\n ")),
        (3, generate_text(1, 200) + " more"),
        (4, generate_text(4, 60) + " someone@mail.example"),
        (5, "12345 !!!"),
        (6, None),
        (7, ""),
        *[(8, generate_text(8, 200_000))] * 2,
        (None, generate_text(9, 60)),
    ]
    docs = input_df = create_documents_df(
        spark,
        [(doc_id, text, doc_id and "en", None, None) for doc_id, text in texts],
        SCHEMA,
    )
    expected_ids_by_stage = [
        [1, 2, 3, 4, 8, 8, None],
        [1, 3, 4, 8, None],
        [1, 4, 8, None],
        [1, 4, 8, None],
    ]
    for (_, stage), expected_ids in zip(
        corpus_pipeline.STAGES[:-1], expected_ids_by_stage, strict=True
    ):
        docs = materialize_table(stage(spark, docs, "unused"))
        assert docs.dtypes == input_df.dtypes
        assert to_multiset(docs, "doc_id") == {
            (doc_id,): expected_ids.count(doc_id) for doc_id in expected_ids
        }
    redacted_text = generate_text(4, 60) + " [EMAIL]"
    assert rows(docs.filter("doc_id = 4"), "text", "n_chars", "spans") == {
        (redacted_text, len(redacted_text), "extra")
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert set(to_multiset(packed_df, "doc_id")) == {(1,), (4,), (8,), (None,)}


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, [], SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_packs_most_sample_documents_without_duplicates(
    spark, small_catalog, sample_texts
):
    packed_texts = [
        sample_texts[doc_id]
        for (doc_id,) in to_multiset(
            corpus_pipeline.run(spark, small_catalog), "doc_id"
        )
    ]
    assert 0.8 * len(sample_texts) < len(packed_texts) == len(set(packed_texts))
