"""Entry points that apply each corpus operator to a folder's `documents`, `conversations` or `embeddings` table."""

import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.llm import (
    alignment,
    exact,
    language,
    licenses,
    minhash,
    negatives,
    packing,
    pii,
    quality,
    quotes,
    substrings,
    token_counts,
)
from grantscope.llm.batches import (
    broadcast_model,
    flatten_lists,
    select_id_and_text,
    map_slices,
)
from grantscope.llm.byte_bpe import ByteCodec
from grantscope.llm.columns import collapse_whitespace
from grantscope.llm.license_rules import CORE_RULES
from grantscope.llm.spelling import ByteLevelEncoder, SentencePieceEncoder

ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
COUNTING_MODEL = "piece_bpe_32k.model"
ENCODING_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(
    spark: SparkSession, source: str | os.PathLike, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or folder `<name>.parquet` from the source folder."""
    return spark.read.parquet(f"{os.fspath(source).rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder` (default: TOKENIZER_DIR). Only the driver needs access."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def judge_quality(spark: SparkSession, source: str) -> DataFrame:
    """Compute word, symbol and repetition metrics, and flag documents that pass document- and host-level checks."""
    metrics = quality.evaluate_documents(read_table(spark, source))
    metrics = metrics.withColumn("base_failed", F.expr("too_short OR repetitive"))
    first_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return metrics.select(*first_cols, *metrics.drop(*first_cols).columns)


def report_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's email addresses, IP addresses, card numbers and phone numbers, and list all PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    core_kinds = [recognizer.kind for recognizer in pii.CORE_RECOGNIZERS]
    return pii.detect_pii(read_table(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def thread_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Reconstruct each conversation in reply order, with quoted text removed."""
    return quotes.group_into_conversations(
        quotes.thread_messages(read_table(spark, source, "conversations"))
    )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the smallest id with the same text, and include its content hash."""
    docs = read_table(spark, source).select(
        "doc_id", "text", exact.content_hash().alias("text_sha256")
    )
    return exact.exact_duplicates(docs, carry=["text_sha256"])


def predict_languages(
    spark: SparkSession,
    source: str,
    *,
    max_languages: int | None = language.DEFAULT_MAX_LANGUAGES,
) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, source)
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    model = language.train_language_model(
        docs.filter(~held_out), max_languages=max_languages
    )
    return language.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def find_near_duplicates(
    spark: SparkSession, source: str, *, shingle_words: int = 2
) -> DataFrame:
    """Cluster documents whose word shingles (bigrams by default) have a Jaccard similarity of at least 0.8."""
    return minhash.near_duplicates(
        read_table(spark, source), minhash.MinHashConfig(shingle_words)
    )


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in 50-word spans duplicated from earlier documents, and hash the remaining text."""
    cleaned = substrings.remove_repeated_spans(read_table(spark, source))
    return cleaned.withColumn(
        "kept_sha256", F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    ).drop("text")


def count_document_tokens(
    spark: SparkSession,
    source: str,
    *,
    limit: int = 4096,
    tokenizers: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those with more than `limit` tokens."""
    counter = token_counts.TokenCounter(vocabulary_file(COUNTING_MODEL, tokenizers))
    counts = token_counts.count_tokens(read_table(spark, source), counter)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def encode_and_decode(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Round-trip each document through the codec and hash both results. Token ids never leave the task."""
    codec = broadcast_model(
        spark, ByteCodec(vocabulary_file(ENCODING_RANKS, tokenizers))
    )

    def round_trip(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encoded = codec.value.ids(batch["text"])
        ids, bounds = flatten_lists(encoded)
        ids = ids.to_numpy().astype("<u4")
        columns = {
            "doc_id": batch["doc_id"],
            "n_tokens": bounds[1:] - bounds[:-1],
            "ids_sha256": [
                hashlib.sha256(ids[start:end]).hexdigest()
                for start, end in pairwise(bounds.tolist())
            ],
            "decoded_sha256": [
                hashlib.sha256(data).hexdigest()
                for data in codec.value.decode(encoded).to_pylist()
            ],
        }
        yield pa.record_batch(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_slices(select_id_and_text(read_table(spark, source)), round_trip, schema)


def packing_plan(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a 2,048-token sequence."""
    encoder = packing.WordEncoder(vocabulary_file(PACKING_TOKENIZER, tokenizers))
    return packing.pack_pieces(
        packing.split_into_pieces(docs, encoder, END_OF_DOCUMENT).drop("ids")
    )


def pack_documents(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the placement of each piece."""
    return packing_plan(read_table(spark, source), tokenizers)


def _build_aligner(tokenizers: str | None) -> alignment.Aligner:
    byte_level_path, sentencepiece_path = (
        vocabulary_file(name, tokenizers) for name in ALIGNED_TOKENIZERS
    )
    return alignment.Aligner(
        ByteLevelEncoder(byte_level_path), SentencePieceEncoder(sentencepiece_path)
    )


def _sha256_of_parts(parts: list[memoryview]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest() if parts else ""


def align_tokenizers(
    spark: SparkSession, source: str, *, tokenizers: str | None = None
) -> DataFrame:
    """Align each document's tokens across two tokenizers, score how common its links are, and hash its groups."""
    annotators = {"groups_sha256": _sha256_of_parts}
    scores = alignment.CorpusLinks(
        read_table(spark, source), _build_aligner(tokenizers), annotators
    ).scores()
    return scores.select(*scores.drop("groups_sha256").columns, "groups_sha256")


def report_licenses(spark: SparkSession, source: str) -> DataFrame:
    """List the licenses each document names or quotes, and locate direct mentions of MIT, Apache and GPL."""
    core_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(CORE_RULES)
    )
    scanned = licenses.scan_licenses(read_table(spark, source)).withColumn(
        "base", core_detections
    )
    base_labels = licenses.get_distinct_labels(F.col("base"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(base_labels, ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base_labels, "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def build_training_triplets(embeddings: DataFrame, anchor_step: int = 50) -> DataFrame:
    """Search all rows for positives and hard negatives. Anchors are the rows whose id is divisible by `anchor_step`."""
    return negatives.hard_negatives(embeddings, F.col("vec_id") % anchor_step == 0)


def mine_hard_negatives(
    spark: SparkSession, source: str, *, anchor_step: int = 50
) -> DataFrame:
    """Run `build_training_triplets` on the source folder's `embeddings` table."""
    return build_training_triplets(read_table(spark, source, "embeddings"), anchor_step)
