"""Ingest exported API responses into tables and write catalog snapshots."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.catalog import advance
from grantscope.catalog.edges import observed_edges
from grantscope.catalog.memberships import observed_memberships
from grantscope.jobs.publishing import Outputs, open_version, publish
from grantscope.model import CREDENTIAL_KINDS, ROLE_NAME
from grantscope.operators.joins import union_by_name
from grantscope.session import materialize
from grantscope.sources import responses, scans, snapshots
from grantscope.sources.schemas import BODY_SCHEMAS, OBSERVED_TABLE_SCHEMAS
from grantscope.sources.tables import Source, Tables
from grantscope.sources.versions import Version

Scan = Callable[[DataFrame], DataFrame]


def _role_edges(documents: DataFrame) -> DataFrame:
    return observed_edges(scans.roles(documents), "role_id")


def _memberships(documents: DataFrame) -> DataFrame:
    return observed_memberships(scans.roles(documents)).distinct()


# Maps each export table to its source response kinds and the function that builds it.
_EXPORT_TABLES: dict[str, tuple[tuple[str, ...], Scan]] = {
    "storage_profiles": (("storage_profile",), scans.storage_profiles),
    "warehouses": (("warehouses",), scans.warehouses),
    "databases": (("database",), scans.databases),
    "roles": (("role",), scans.roles),
    "role_edges": (("role",), _role_edges),
    "memberships": (("role",), _memberships),
    "members": (("members",), scans.members),
    "grants": (("grants",), scans.grants),
    "credentials": (CREDENTIAL_KINDS, scans.credentials),
}


def _scan_tables(
    api_responses: DataFrame, names: Sequence[str], accounted: bool
) -> Outputs:
    """Build the named tables and their findings from the current responses in a single scan."""
    kinds = sorted({kind for name in names for kind in _EXPORT_TABLES[name][0]})
    classified = responses.classify(responses.filter_by_kind(api_responses, *kinds))
    compacted = materialize(
        responses.compact_responses(classified, with_receipts=accounted)
    )
    documents, quarantined = responses.parse_documents(
        compacted, *kinds
    ), responses.get_quarantined_responses(compacted)
    if len(names) > 1:
        documents = materialize(documents)

    outputs = {name: _EXPORT_TABLES[name][1](documents) for name in names}
    finding_dfs = [scans.malformed_findings(quarantined)]
    if "databases" in names:
        finding_dfs.append(scans.location_findings(outputs["databases"]))
    if "grants" in names:
        finding_dfs.append(scans.partial_grant_findings(documents))
    if accounted:
        outputs.update(
            quarantine=quarantined, accounting=responses.summarize_responses(compacted)
        )
    return {**outputs, "findings": union_by_name(*finding_dfs)}


def _load(
    spark: SparkSession,
    source: Source,
    target: str | None,
    *names: str,
    accounted: bool = False
) -> Version:
    tables = Tables.of(spark, source, "api_responses")
    return publish(
        tables,
        target,
        "ingest",
        lambda: _scan_tables(tables.api_responses, names, accounted),
        outputs=names,
    )


def ingest_catalog_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load all current responses into nine typed tables and report response counts by outcome.

    Also writes `quarantine`, `findings` and `accounting`. Returns `accounting`, which counts the loaded,
    gone, superseded, malformed and failed responses per organization and kind.
    """
    return _load(spark, source, target, *_EXPORT_TABLES, accounted=True).read(
        "accounting"
    )


def scan_storage_profiles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the current storage profile documents, and write findings for malformed ones."""
    return _load(spark, source, target, "storage_profiles").read("storage_profiles")


def scan_warehouses(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the current warehouse listings, preserving their order, and write findings for malformed ones."""
    return _load(spark, source, target, "warehouses").read("warehouses")


def scan_databases(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the current database documents, and write findings for malformed ones and missing locations."""
    return _load(spark, source, target, "databases").read("databases")


def scan_members(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the current member listings, preserving their order, and write findings for malformed ones."""
    return _load(spark, source, target, "members").read("members")


def scan_grants(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the current grant listings, and write findings for malformed ones and for incomplete grants."""
    return _load(spark, source, target, "grants").read("grants")


def scan_credentials(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the current service accounts and role mappings without their secrets, and write findings."""
    return _load(spark, source, target, "credentials").read("credentials")


def scan_roles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the current role documents into `roles`, `role_edges` and `memberships`, and write findings.

    Returns the union of the three tables, with the record type in the `record` column.
    """
    table_by_record_type = {
        "role": "roles",
        "edge": "role_edges",
        "membership": "memberships",
    }
    version = _load(spark, source, target, *table_by_record_type.values())
    tagged_dfs = (
        version.read(name).withColumn("record", F.lit(record_type))
        for record_type, name in table_by_record_type.items()
    )
    records = union_by_name(
        *(df.withColumnRenamed("parent_role_name", "role_name") for df in tagged_dfs)
    )
    return records.select(
        *ROLE_NAME,
        "record",
        "role_id",
        "child_role_name",
        "member_id",
        "email",
        "with_admin"
    )


def advance_catalog(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge the current responses into the seven observed tables, and count the rows kept, removed and added.

    The tables are published under their input names, so any other job can be chained with `after`.
    """
    tables = Tables.of(spark, source, "api_responses", *OBSERVED_TABLE_SCHEMAS)
    previous_tables = {name: tables.load(name) for name in OBSERVED_TABLE_SCHEMAS}

    def build_outputs() -> Outputs:
        compacted = materialize(
            responses.compact_responses(responses.classify(tables.api_responses))
        )
        documents = materialize(responses.parse_documents(compacted, *BODY_SCHEMAS))
        return advance.apply_responses(
            previous_tables,
            documents,
            responses.filter_by_verdict(compacted, responses.GONE),
        )

    version = publish(tables, target, "advance_catalog", build_outputs)
    return advance.count_changes(
        previous_tables, {name: version.read(name) for name in previous_tables}
    )


def snapshot_round_trip(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    shards: int = snapshots.DEFAULT_SHARDS
) -> DataFrame:
    """Write a snapshot of the observed catalog, read it back, and return its row and null counts."""
    tables = Tables.of(spark, source, *OBSERVED_TABLE_SCHEMAS)
    with open_version(tables, target, "snapshot", shards=shards) as version:
        snapshots.write_snapshot(
            version,
            {name: tables.load(name) for name in OBSERVED_TABLE_SCHEMAS},
            shards,
        )
    return snapshots.profile_tables(
        {
            name: snapshots.read_snapshot(version, name)
            for name in OBSERVED_TABLE_SCHEMAS
        }
    )
