"""Historical reports built from all polled API responses in the export."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from grantscope.audit import history, replay
from grantscope.jobs import inputs
from grantscope.jobs.publishing import Outputs, open_version, publish
from grantscope.session import materialize
from grantscope.sources.tables import Source, Tables

DEFAULT_INSTANTS = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in (5, 8, 12))


def grant_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reconstruct the validity intervals of each grant, and write them as `grant_history`."""
    tables = Tables.of(spark, source, "api_responses")
    with open_version(tables, target, "grant_history") as version:
        if not version.committed:
            version.write(grant_history=history.grant_history(tables.api_responses))
    return version.read("grant_history")


def memberships_as_of(
    spark: SparkSession,
    source: Source,
    *,
    instants: Sequence[datetime] = DEFAULT_INSTANTS
) -> DataFrame:
    """List role memberships as of each timestamp in `instants`."""
    return history.memberships_as_of(Tables.of(spark, source).api_responses, instants)


def role_identity_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect roles that were renamed or recreated between polls."""
    return history.role_identity_changes(Tables.of(spark, source).api_responses)


def access_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Replay polled responses on top of the snapshot to compute validity intervals per principal and permission.

    Writes `access_history`, and `findings` for responses that are malformed or missing an id.
    """
    tables = Tables.of(spark, source, "api_responses", *inputs.ACCESS_INPUTS)

    def build_outputs() -> Outputs:
        responses = materialize(replay.access_responses(tables.api_responses))
        timeline = replay.Timeline.of(*inputs.access(tables), responses)
        return {
            "access_history": timeline.access(),
            "findings": replay.replay_findings(responses),
        }

    return publish(tables, target, "access_history", build_outputs).read(
        "access_history"
    )
