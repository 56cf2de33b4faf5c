"""Run quality metrics, PII redaction and license scanning on a 32 MB document with a small executor heap."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

from grantscope.llm.licenses import scan_licenses
from grantscope.llm.pii import redact
from grantscope.llm.quality import compute_quality_metrics
from grantscope.session import build_session
from tests.llm.corpus import generate_text

LINE, LINES = generate_text(0, 64_000), 105
# The email address is synthetic.
TEXT_SUFFIX = "Write to a@b.example about the MIT License"


def in_small_heap(path):
    spark = build_session(
        "local[1]",
        {"spark.driver.memory": "1800m", "spark.ui.showConsoleProgress": "false"},
    )
    docs = spark.read.parquet(path)
    results = (
        compute_quality_metrics(docs).select(
            "n_words", "n_dup_lines", "n_repeat_words"
        ),
        redact(docs).selectExpr("length(text)", "substring_index(text, '\\n', -1)"),
        scan_licenses(docs).select("labels", "detections.start"),
    )
    return [tuple(result.first()) for result in results]


def test_processes_32_mb_document_with_small_heap(tmp_path):
    text = f"{LINE}\n" * LINES + TEXT_SUFFIX
    path = str(tmp_path / "documents.parquet")
    assert len(text) > 32_000_000
    pq.write_table(pa.table({"doc_id": [1], "text": [text], "source": ["a"]}), path)
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(in_small_heap, path).result() == [
            (64_000 * LINES + 7, LINES - 1, 64_000 * LINES),
            (len(text) - 4, "Write to [EMAIL] about the MIT License"),
            (["mit"], [64_000 * LINES + 7]),
        ]
