"""Tests for export ingestion and snapshot reads and writes."""

import json
import re

import pytest

from grantscope.jobs import ingest, sql
from grantscope.jobs.streams import stream_current_catalog
from grantscope.sources.responses import classify
from grantscope.sources.schemas import OBSERVED_TABLE_SCHEMAS, SchemaError
from grantscope.sources.snapshots import read_snapshot, write_snapshot
from grantscope.sources.tables import Tables
from grantscope.sources.versions import VersionedOutput
from tests.support.results import (
    assert_rows_equal,
    to_multiset,
    get_physical_plan,
    query_duckdb,
    rows,
    read_stored_text,
)
from tests.support.tables import make_grants_body, make_response

# This secret and the malformed response bodies that contain it are synthetic test data.
SECRET = "not-a-real-secret"


@pytest.fixture
def export_with_secrets(catalog):
    document = {"name": "robot", "credential_secret": SECRET, "renamed_secret": SECRET}
    bodies = [document, [document], json.dumps(document)[:-2], f"<html>{SECRET}</html>"]
    responses = [
        make_response(seq, "service_account", body) for seq, body in enumerate(bodies)
    ]
    return catalog(
        api_responses=[
            *responses,
            make_response(9, "service_account", document, target="gone", status=404),
        ]
    )


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_catalog_export, ingest.scan_credentials, stream_current_catalog],
)
def test_output_contains_no_secrets(spark, export_with_secrets, target, job):
    job(spark, export_with_secrets, target)
    assert "robot" in read_stored_text(target)
    assert SECRET not in read_stored_text(target)


def test_secrets_are_redacted_before_shuffle_or_checkpoint(spark, export_with_secrets):
    classified_df = classify(Tables(spark, export_with_secrets).api_responses)
    assert "Exchange" not in get_physical_plan(classified_df)
    assert SECRET not in str(to_multiset(classified_df))


def test_ingest_reports_all_data_quality_issues(spark, catalog, target):
    folder = catalog(
        api_responses=[
            make_response(
                1,
                "grants",
                [
                    *make_grants_body("LIST_TABLES"),
                    {"privilege": "X"},
                    {"role": {"id": "r"}},
                    7,
                ],
            ),
            make_response(2, "grants", None),
            make_response(3, "grants", " "),
            make_response(4, "grants", "[{"),
            make_response(5, "grants", {"message": "no"}),
            make_response(5, "grants", {"message": "no"}),
            make_response(6, "grants", "oops", status=500),
            make_response(7, "database", {"namespace": ["a", None, "b"]}, target="d"),
        ]
    )
    assert rows(
        ingest.ingest_catalog_export(spark, folder, target),
        "kind",
        "outcome",
        "responses",
        "entries",
    ) == {
        ("grants", "loaded", 1, 4),
        ("grants", "malformed", 4, 0),
        ("grants", "failed", 1, 0),
        ("database", "loaded", 1, 1),
    }
    output = VersionedOutput(spark, target)
    reasons = {2: "null_body", 3: "empty_body", 4: "invalid_json", 5: "wrong_shape"}
    assert dict(rows(output.read("quarantine"), "seq", "reason")) == reasons
    assert rows(output.read("findings"), "code", "value") == {
        *((reason, str(seq)) for seq, reason in reasons.items()),
        *(("incomplete_grant", index) for index in "123"),
        ("no_location", None),
    }
    assert rows(output.read("grants"), "privilege") == {("LIST_TABLES",)}
    assert rows(output.read("databases"), "database_name") == {("a.b",)}


def test_full_ingest_matches_per_table_scan_sql(spark, tangle, target):
    ingest.ingest_catalog_export(spark, tangle, target)
    version = VersionedOutput(spark, target).current()
    for name in (
        "storage_profiles",
        "warehouses",
        "databases",
        "members",
        "grants",
        "credentials",
    ):
        assert_rows_equal(
            version.read(name).toArrow(),
            query_duckdb(tangle, sql.load_sql(f"scan_{name}")),
        )
    record_counts = to_multiset(
        query_duckdb(tangle, sql.load_sql("scan_roles")), "record"
    )
    for record_type, name in {
        "role": "roles",
        "edge": "role_edges",
        "membership": "memberships",
    }.items():
        assert version.read(name).count() == record_counts[record_type,]


def test_snapshot_round_trip_preserves_rows(spark, tangle, target):
    ingest.snapshot_round_trip(spark, tangle, target)
    version = VersionedOutput(spark, target).current()
    tables = Tables(spark, tangle)
    for name in OBSERVED_TABLE_SCHEMAS:
        assert to_multiset(read_snapshot(version, name)) == to_multiset(
            tables.load(name).drop("access_policy", "trust_policy")
        )


def test_reading_one_organization_uses_partition_pruning(spark, medium_catalog, target):
    roles_df = Tables(spark, medium_catalog).catalog_roles
    with VersionedOutput(spark, target).open("first") as version:
        write_snapshot(version, {"catalog_roles": roles_df})
    organization_id = roles_df.first().organization_id
    org_roles_df = read_snapshot(
        VersionedOutput(spark, target).current(), "catalog_roles", organization_id
    )
    assert to_multiset(org_roles_df) == to_multiset(
        roles_df.filter(roles_df.organization_id == organization_id)
    )
    assert re.search(
        r"PartitionFilters: \[.*shard#\d+ = \d", get_physical_plan(org_roles_df)
    )


def test_second_write_replaces_snapshot(spark, tangle, target):
    members_df = Tables(spark, tangle).org_members
    output = VersionedOutput(spark, target)
    for run_id, df in {
        "first": members_df,
        "second": members_df.filter("pos < 50"),
    }.items():
        with output.open(run_id) as version:
            write_snapshot(version, {"org_members": df})
        assert to_multiset(
            read_snapshot(output.current(), "org_members")
        ) == to_multiset(df)


def test_write_snapshot_rejects_missing_column(spark, tangle, target):
    with pytest.raises(SchemaError, match="email is missing"), VersionedOutput(
        spark, target
    ).open("first") as version:
        write_snapshot(
            version, {"org_members": Tables(spark, tangle).org_members.drop("email")}
        )
    assert VersionedOutput(spark, target).latest() is None
