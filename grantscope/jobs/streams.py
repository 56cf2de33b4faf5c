"""Streaming jobs over the exported API responses.

Each job processes new files incrementally, updates its tables in `target`, and returns the cumulative
result. That result doesn't depend on the order in which responses arrive, or on how they are batched.
"""

from pyspark.sql import DataFrame, SparkSession

from grantscope.session import new_scratch_folder
from grantscope.sources.tables import Source, Tables
from grantscope.streaming.access import (
    AdminPromotions,
    DriftAlerts,
    GrantChanges,
    explode_change_feed,
)
from grantscope.streaming.catalog import CurrentCatalog, ExportHealth
from grantscope.streaming.runner import Monitor, StreamOptions, run_monitor
from grantscope.streaming.store import StreamStore

_DEFAULT_STREAM_OPTIONS = StreamOptions()


def _run_stream(
    tables: Tables, monitor: Monitor, target: str | None, options: StreamOptions
) -> StreamStore:
    responses = tables.stream("api_responses", options.files_per_batch)
    return run_monitor(
        responses, monitor, target or new_scratch_folder(tables.spark), options
    )


def stream_current_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Maintain the latest document for each polled object, excluding secrets, and quarantine malformed responses."""
    store = _run_stream(Tables.of(spark, source), CurrentCatalog(), target, options)
    return store.read("documents").drop("warehouse_id", "document")


def stream_export_health(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Count good, malformed, gone and failed responses per organization and hour."""
    return _run_stream(Tables.of(spark, source), ExportHealth(), target, options).read(
        "health"
    )


def stream_grant_changes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Derive a change feed of grants and revocations from full grant listings, correcting for late arrivals."""
    return explode_change_feed(
        _run_stream(Tables.of(spark, source), GrantChanges(), target, options).read(
            "feed"
        )
    )


def stream_drift_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Append an alert whenever a listing shows that a declared role's grants differ from the desired state."""
    tables = Tables.of(spark, source)
    return _run_stream(tables, DriftAlerts(tables.grant_sets), target, options).read(
        "alerts"
    )


def stream_admin_promotions(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    options: StreamOptions = _DEFAULT_STREAM_OPTIONS
) -> DataFrame:
    """Track the users who have become admins of a role since the catalog snapshot."""
    tables = Tables.of(spark, source)
    return _run_stream(
        tables, AdminPromotions(tables.catalog_roles), target, options
    ).read("promotions")
