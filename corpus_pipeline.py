"""Turn raw documents into packed training sequences: language filter, exact and near dedup, PII redaction, packing.

Every stage takes (spark, docs, sf_dir) and uses only `docs`. All but the last preserve the input columns,
including extra ones. Every stage accepts an empty table, and texts of any length are processed without truncation.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import exact, jobs, language, minhash, pii
from grantscope.session import run_stages


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    max_languages: int | None = language.DEFAULT_MAX_LANGUAGES
) -> DataFrame:
    """Train a language model on the labelled documents and drop documents that match no known language.

    Null, empty and letterless texts are dropped. A null label only excludes a row from training; if there are
    no labels, every text containing a letter is kept. Duplicate rows are kept or dropped together, and ties between
    languages don't affect the result. More than `max_languages` labels raises an error; None disables the limit.
    """
    return language.filter_by_language(
        docs, language.train_language_model(docs, max_languages=max_languages)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest id. Null and empty texts are treated as equal."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles.

    Rows with no id or no words are kept. Rows that share an id are kept or dropped together.
    """
    return minhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags, and recompute `n_chars` if the column exists.

    All rows are kept, including duplicates, and null or empty texts are unchanged. Overlapping spans are merged
    and take the tag of the earliest span, with ties going to the recognizer listed first.
    """
    masked = pii.redact(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences of 2,048 tokens, returning one row per chunk.

    A null or empty text yields only its end token. Duplicate rows and rows without an id are all packed.
    Equal-length chunks are ordered by id and start offset, so the result doesn't depend on the cluster.
    """
    return jobs.packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to the shared directory and read back, then deleted once the next is complete.
    """
    return run_stages(
        jobs.read_table(spark, sf_dir),
        [partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES],
    )
