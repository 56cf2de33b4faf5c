"""Tests for the command-line interface."""

import pytest

from grantscope.cli import JOBS, main
from grantscope.sources.versions import VersionedOutput
from grantscope.streaming.catalog import ExportHealth
from grantscope.streaming.store import StreamStore
from tests.support.results import rows
from tests.support.tables import (
    timestamp_at,
    directory,
    make_membership_set,
    make_response,
    role,
)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_job_applies_options_and_publishes_output(
    spark, catalog, target, capsys
):
    folder = catalog(
        api_responses=[make_response(1, "role", {"members": [{"id": "ann"}]})]
    )
    main(
        [
            "memberships_as_of",
            str(folder),
            target,
            "--instants",
            "2025-03-01T00:30",
            "2025-03-01T02:00+01:00",
        ]
    )
    version = VersionedOutput(spark, target).current()
    assert rows(version.read("report"), "as_of", "member_id") == {
        (timestamp_at(1).timestamp(), "ann")
    }
    assert capsys.readouterr().out.strip() == version.folder.path


def test_write_job_accepts_flags(spark, catalog, target):
    folder = catalog(
        membership_sets=[make_membership_set("recorded", "r")],
        catalog_roles=[role("r", admins=["ann"])],
        org_members=directory("ann"),
    )
    main(["reconcile_memberships", str(folder), target, "--remove-admins"])
    assert rows(VersionedOutput(spark, target).read("requests"), "action", "body") == {
        ("remove", '["ann"]')
    }


def test_streaming_job_processes_available_data_and_stops(spark, catalog, target):
    folder = catalog(api_responses=[make_response(1, "role", {})])
    main(["stream_export_health", str(folder), target, "--files-per-batch", "1"])
    assert rows(
        StreamStore(spark, target, ExportHealth.tables).read("health"), "good"
    ) == {(1,)}
