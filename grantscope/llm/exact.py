"""Exact deduplication by progressive refinement: compare lengths, then prefix hashes, then full content hashes.

Texts are duplicates if they are identical after collapsing whitespace. The first pass computes only each
text's length and prefix hash. The second computes full hashes for the texts that share both with another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.llm.columns import collapse_whitespace, text_or_empty
from grantscope.llm.joins import BloomFilter, join_groups
from grantscope.operators.ordering import first_per_key
from grantscope.session import materialize_table

PREFIX_CHARS = 256


def content_hash() -> Column:
    """Return the hex SHA-256 digest of `text` after collapsing whitespace."""
    return F.sha2(collapse_whitespace(text_or_empty()), 256)


def _prefix_fingerprints(
    docs: DataFrame, prefix_chars: int, carry: Sequence[str] = ()
) -> DataFrame:
    text = collapse_whitespace(text_or_empty())
    prefix_hash = F.xxhash64(F.left(text, F.lit(prefix_chars)))
    return materialize_table(
        docs.select(
            "doc_id",
            F.length(text).alias("_length"),
            prefix_hash.alias("_start"),
            *carry
        )
    )


def _duplicate_candidate_filter(fingerprints: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the ids of documents that share both length and prefix hash with another."""
    candidates = fingerprints.select("doc_id", "_length", "_start")
    for keys in (["_length"], ["_length", "_start"]):
        duplicate_keys = (
            candidates.groupBy(*keys).agg(F.count("*").alias("size")).filter("size > 1")
        )
        candidates = materialize_table(
            join_groups(candidates, duplicate_keys, keys).drop("size")
        )
    return BloomFilter(candidates, "doc_id")


def exact_duplicates(
    docs: DataFrame, *, prefix_chars: int = PREFIX_CHARS, carry: Sequence[str] = ()
) -> DataFrame:
    """Group rows by text and return each row's `doc_id`, `keep_id`, `group_size`, `kept` and `carry` columns.

    `keep_id` is the smallest id in the group. Text is never shuffled. Null and empty texts are equal.
    Identical rows are all returned and counted, and share the same `kept` value. A row with a null id
    is `kept` only if every id in its group is null.
    """
    fingerprints = _prefix_fingerprints(docs, prefix_chars, carry)
    bloom_filter = _duplicate_candidate_filter(fingerprints)
    hashed = materialize_table(
        bloom_filter.passed(docs).select(
            "doc_id", F.unhex(content_hash()).alias("_hash"), *carry
        )
    )
    groups = hashed.groupBy("_hash").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("size")
    )
    candidates = join_groups(hashed, groups, ["_hash"]).selectExpr(
        "doc_id", "keep_id", "size AS group_size", *carry
    )
    all_docs = candidates.union(
        bloom_filter.rejected(fingerprints).select("doc_id", "doc_id", F.lit(1), *carry)
    )
    return all_docs.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", *carry
    )


def drop_exact_duplicates(
    docs: DataFrame, *, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id (nulls last) unchanged.

    Null and empty texts are equal. Identical rows collapse to one, and ties on id and text are broken by
    a row hash. Only duplicate candidates are shuffled, at most one per text from each task.
    """
    bloom_filter = _duplicate_candidate_filter(_prefix_fingerprints(docs, prefix_chars))
    hashed = bloom_filter.passed(docs).select(
        F.unhex(content_hash()).alias("hash"), F.struct("*").alias("row")
    )
    deduplicated = first_per_key(
        hashed, ["hash"], [F.asc_nulls_last("row.doc_id"), F.xxhash64(F.to_json("row"))]
    )
    return bloom_filter.rejected(docs).union(deduplicated.select("row.*"))
