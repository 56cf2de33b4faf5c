"""Classify exported service responses as good, gone, malformed or failed, and select the latest per object.

Call `classify` first. The other functions operate on its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import evaluate_once, make_struct
from grantscope.functions.json import is_json, first_json_char, read_json
from grantscope.model import CREDENTIAL_KINDS, ORG, POLL_ORDER, POLLED_OBJECT
from grantscope.operators.ordering import first_per_key
from grantscope.sources.schemas import (
    BODY_SCHEMAS,
    CREDENTIAL_BODY_SCHEMA,
    LISTING_KINDS,
)

GOOD, MALFORMED, GONE, FAILED = VERDICTS = ("good", "malformed", "gone", "failed")
_RECEIPT = "receipt"


def filter_by_kind(responses: DataFrame, *kinds: str) -> DataFrame:
    """Filter raw or classified responses to the given kinds."""
    return responses.filter(F.col("kind").isin(*kinds))


def filter_by_verdict(classified: DataFrame, *verdicts: str) -> DataFrame:
    """Filter classified responses to the given verdicts."""
    return classified.filter(F.col("verdict").isin(*verdicts))


def classify(responses: DataFrame) -> DataFrame:
    """Add a `verdict` to each response, and a `reason` if it is malformed.

    A response is good if it has a 2xx status and valid JSON: an array for listings, an object for the other
    kinds. Only good responses keep their body, and credential bodies are reduced to an allowlist of safe
    fields, so secrets never reach a later step, including shuffles and checkpoints.
    """
    is_listing = F.col("kind").isin(*LISTING_KINDS)
    reason = (
        F.when(F.expr("status NOT BETWEEN 200 AND 299"), None)
        .when(F.isnull("body"), "null_body")
        .when(first_json_char("body") == "", "empty_body")
        .when(~is_json("body"), "invalid_json")
        .when(
            first_json_char("body") != F.when(is_listing, "[").otherwise("{"),
            "wrong_shape",
        )
    )
    verdict = f"""CASE WHEN status = 404 THEN '{GONE}' WHEN status NOT BETWEEN 200 AND 299 THEN '{FAILED}'
                       WHEN reason IS NULL THEN '{GOOD}' ELSE '{MALFORMED}' END"""
    is_bad = F.col("verdict") != GOOD
    redacted = F.to_json(read_json("body", CREDENTIAL_BODY_SCHEMA))
    body = (
        F.when(is_bad, None)
        .when(F.col("kind").isin(*CREDENTIAL_KINDS), redacted)
        .otherwise(F.col("body"))
    )
    with_reason = responses.withColumn("reason", evaluate_once(reason))
    return with_reason.withColumn("verdict", F.expr(verdict)).withColumn("body", body)


def entry_count() -> Column:
    """Return the entry count: the array length for a good listing, 1 for any other good response, otherwise 0."""
    num_entries = F.when(
        F.col("kind").isin(*LISTING_KINDS), F.json_array_length("body")
    ).otherwise(1)
    return F.when(F.col("verdict") == GOOD, num_entries).otherwise(0).cast("long")


def parse_documents(classified: DataFrame, *kinds: str) -> DataFrame:
    """Parse the bodies of good responses of the given kinds into a `document` struct with one field per kind."""
    parsed = make_struct(
        **{
            kind: F.when(F.col("kind") == kind, read_json("body", BODY_SCHEMAS[kind]))
            for kind in kinds
        }
    )
    return (
        filter_by_verdict(filter_by_kind(classified, *kinds), GOOD)
        .withColumn("document", evaluate_once(parsed))
        .drop("body")
    )


def latest(responses: DataFrame, keys: Sequence[str] = POLLED_OBJECT) -> DataFrame:
    """Return the latest response per key by fetch time, breaking ties by arrival order."""
    return first_per_key(responses, keys, [F.desc(column) for column in POLL_ORDER])


def compact_responses(
    classified: DataFrame, *, with_receipts: bool = False
) -> DataFrame:
    """Keep each object's latest good or gone response and deduplicate malformed responses, in a single pass.

    With `with_receipts`, also keep one row without a body for each distinct good, gone or failed response,
    so that `summarize_responses` can count them.
    """
    is_good_or_gone = F.col("verdict").isin(GOOD, GONE)
    if with_receipts:
        verdicts = F.when(
            is_good_or_gone, F.array("verdict", F.lit(_RECEIPT))
        ).otherwise(F.array("verdict"))
        df = classified.withColumn("verdict", F.explode(verdicts))
        df = df.withColumn("body", F.when(is_good_or_gone, F.col("body")))
    else:
        df = filter_by_verdict(classified, GOOD, GONE, MALFORMED)
    df = df.withColumn("_apart", F.when(~is_good_or_gone, F.col("seq")))
    return latest(df, [*POLLED_OBJECT, "_apart"]).drop("_apart")


def get_quarantined_responses(compacted: DataFrame) -> DataFrame:
    """Return malformed responses without their bodies, which can't be reliably redacted. Use `seq` to look them up."""
    return filter_by_verdict(compacted, MALFORMED).select(
        "seq", *POLLED_OBJECT, "fetched_at", "reason"
    )


def summarize_responses(compacted: DataFrame) -> DataFrame:
    """Count distinct responses and loaded `entries` per organization, kind and `outcome`.

    An object's latest good or gone response counts as loaded or gone, and its earlier ones as superseded.
    """
    counts_by_kind = compacted.groupBy(ORG, "kind").agg(
        *(
            F.count_if(F.col("verdict") == verdict).alias(verdict)
            for verdict in (*VERDICTS, _RECEIPT)
        ),
        F.sum(entry_count()).alias("entries"),
    )
    outcomes = F.expr("""stack(5,
        'failed', failed, 0L,
        'malformed', malformed, 0L,
        'superseded', receipt - good - gone, 0L,
        'gone', gone, 0L,
        'loaded', good, entries)""")
    return counts_by_kind.select(
        ORG, "kind", outcomes.alias("outcome", "responses", "entries")
    ).filter("responses > 0")
