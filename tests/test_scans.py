"""Tests for parsing API listings and documents into rows, against hand-computed results. All data is synthetic."""

from grantscope.jobs import ingest
from grantscope.sources.versions import VersionedOutput
from tests.support.results import rows
from tests.support.tables import make_response


def run_scan_job(spark, catalog, target, job, kind, stale_body, **current):
    """Run a scan job and return its rows.

    `current` maps each polled target to its latest valid body. These are mixed with stale, failed, malformed and
    duplicate responses, plus a deleted target, none of which may affect the returned rows.
    """
    polls = [(stale_body, "deleted", 200, 1), (None, "deleted", 404, 2)]
    for name, body in current.items():
        polls += [
            (stale_body, name, 200, 5),
            (body, name, 201, 5),
            (stale_body, name, 200, 4),
            (stale_body, name, 503, 6),
        ]
        polls.append(("<html>", name, 200, 7))
    responses = [
        make_response(seq, kind, body, target=name, status=status, hour=hour)
        for seq, (body, name, status, hour) in enumerate(polls)
    ]
    result_rows = rows(job(spark, catalog(api_responses=responses * 2), target))
    assert rows(
        VersionedOutput(spark, target).read("findings").filter("code = 'invalid_json'"),
        "subject",
    ) == set(zip(current))
    return result_rows


def test_scan_warehouses_preserves_order_and_duplicates(spark, catalog, target):
    warehouse = {
        "id": "z",
        "name": 'a "b"\\',
        "region": "north",
        "storage_profile_id": "s",
        "extra": 1,
    }
    pages = {"first": [warehouse, {"id": "a"}, warehouse], "empty": []}
    assert run_scan_job(
        spark,
        catalog,
        target,
        ingest.scan_warehouses,
        "warehouses",
        [{"id": "old"}],
        **pages
    ) == {
        ("org", "first", 0, "z", 'a "b"\\', "north", "s"),
        ("org", "first", 1, "a", None, None, None),
        ("org", "first", 2, "z", 'a "b"\\', "north", "s"),
    }


def test_scan_members_does_not_normalize_values(spark, catalog, target):
    pages = {
        "first": [{"id": "m", "email": " É@X"}, {"id": "m"}],
        "second": [{"email": "é@x"}],
        "empty": [],
    }
    assert run_scan_job(
        spark, catalog, target, ingest.scan_members, "members", [{"id": "old"}], **pages
    ) == {
        ("org", "first", 0, "m", " É@X"),
        ("org", "first", 1, "m", None),
        ("org", "second", 0, None, "é@x"),
    }


def test_scan_databases_concatenates_namespace_and_flags_missing_location(
    spark, catalog, target
):
    database = {
        "warehouseId": "claimed",
        "namespace": ["a", None, "b.c"],
        "properties": {"location": "s3://b/a"},
    }
    documents = {
        "whole": database,
        "miscased": {"namespace": [], "properties": {"Location": "x"}},
        "bare": {},
    }
    assert run_scan_job(
        spark, catalog, target, ingest.scan_databases, "database", database, **documents
    ) == {
        ("org", "whole", "w", "a.b.c", "s3://b/a", False),
        ("org", "miscased", "w", "", None, True),
        ("org", "bare", "w", None, None, True),
    }


def test_scan_storage_profiles_uses_ids_from_request_and_ignores_stale_responses(
    spark, catalog, target
):
    fields = {
        "account_id": "007",
        "region": "north",
        "bucket": "b",
        "role_arn": "arn",
        "external_id": "e",
    }
    documents = {
        "whole": {"storage_profile_id": "x", "organization_id": "y", **fields},
        "bare": {"bucket": "c"},
    }
    assert run_scan_job(
        spark,
        catalog,
        target,
        ingest.scan_storage_profiles,
        "storage_profile",
        fields,
        **documents
    ) == {
        ("org", "whole", "007", "north", "b", "arn", "e"),
        ("org", "bare", None, None, "c", None, None),
    }
