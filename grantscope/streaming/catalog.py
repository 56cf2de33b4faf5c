"""Export monitors for each object's current document and hourly data quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.functions.json import read_json
from grantscope.model import ORG, POLLED_OBJECT
from grantscope.session import materialize
from grantscope.sources.responses import (
    GONE,
    GOOD,
    VERDICTS,
    classify,
    entry_count,
    latest,
    get_quarantined_responses,
    compact_responses,
    filter_by_verdict,
)
from grantscope.sources.schemas import BODY_SCHEMAS
from grantscope.streaming.store import StoredTable, StreamStore


class CurrentCatalog:
    """Keeps the latest `GOOD` or `GONE` response per object. A 404 is a tombstone, so late data can't restore it."""

    needs_distinct = False
    tables = {
        "documents": StoredTable(
            """organization_id string, kind string, target string, seq bigint, fetched_at timestamp,
            present boolean, entries bigint, warehouse_id string, document string""",
            latest,
        ),
        "quarantine": StoredTable(
            "seq bigint, organization_id string, kind string, target string, fetched_at timestamp, reason string",
            lambda rows: rows.distinct(),
        ),
    }

    def prepare(self, responses: DataFrame) -> DataFrame:
        return classify(responses)

    def update(self, batch: DataFrame, store: StreamStore) -> dict[str, DataFrame]:
        # Parse and reserialize each body with its schema to drop every field that isn't known to be safe.
        sanitized_bodies = (
            F.when(F.col("kind") == kind, F.to_json(read_json("body", schema)))
            for kind, schema in BODY_SCHEMAS.items()
        )
        compacted = materialize(compact_responses(batch))
        current = filter_by_verdict(compacted, GOOD, GONE).select(
            *POLLED_OBJECT,
            "seq",
            "fetched_at",
            (F.col("verdict") == GOOD).alias("present"),
            entry_count().alias("entries"),
            "warehouse_id",
            F.coalesce(*sanitized_bodies).alias("document"),
        )
        return {
            "documents": current,
            "quarantine": get_quarantined_responses(compacted),
        }


def _sum_counts_by_hour(rows: DataFrame) -> DataFrame:
    return rows.groupBy(ORG, "hour_start").agg(
        *(F.sum(name).alias(name) for name in VERDICTS)
    )


class ExportHealth:
    """Counts the distinct responses of each verdict per organization and UTC hour."""

    needs_distinct = True
    tables = {
        "health": StoredTable(
            "organization_id string, hour_start timestamp, good bigint, malformed bigint, gone bigint, failed bigint",
            _sum_counts_by_hour,
        )
    }

    def prepare(self, responses: DataFrame) -> DataFrame:
        return classify(responses).select("seq", ORG, "fetched_at", "verdict")

    def update(self, batch: DataFrame, store: StreamStore) -> dict[str, DataFrame]:
        hour_start = "timestamp_seconds(unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600)) AS hour_start"
        verdict_flags = batch.selectExpr(
            ORG,
            hour_start,
            *(f"bigint(verdict = '{name}') AS {name}" for name in VERDICTS),
        )
        return {"health": _sum_counts_by_hour(verdict_flags)}
