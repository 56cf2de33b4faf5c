"""Tests that outputs are published atomically, resume after a crash, and never overwrite earlier versions."""

import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantscope.jobs import changes, checks, ingest, reconcile, state
from grantscope.session import get_shared_folder
from grantscope.sources.schemas import SchemaError
from grantscope.sources.tables import Tables
from grantscope.sources.versions import VersionedOutput, Version
from tests.support.results import to_multiset, rows
from tests.support.tables import (
    make_declared_object,
    directory,
    grant,
    make_grant_set,
    make_membership_set,
    make_response,
    role,
    write_table,
)


class SimulatedCrash(Exception):
    """Raised to simulate the process terminating mid-run."""


def get_file_mtimes(folder) -> dict[Path, float]:
    return {
        path: path.stat().st_mtime for path in Path(folder).rglob("*") if path.is_file()
    }


def read_version_tables(version: Version) -> dict:
    return {name: to_multiset(version.read(name)) for name in version.tables}


@pytest.fixture
def folder(catalog):
    grant_sets = [
        make_grant_set("desired", ["CREATE_TABLE"]),
        make_grant_set("recorded", ["LIST_TABLES"]),
    ]
    return catalog(grant_sets=grant_sets, role_grants=[grant("LIST_TABLES")])


def test_requests_are_written_as_json_partitioned_by_phase(spark, folder, target):
    reconcile.reconcile_database_grants(spark, folder, target)
    requests_dir = Path(VersionedOutput(spark, target).current().path_of("requests"))
    bodies = {
        path.parent.name: json.loads(json.loads(path.read_text())["body"])
        for path in requests_dir.glob("*/*.json")
    }
    assert bodies == {
        "phase=1": [{"roleId": "r-id", "privilege": "LIST_TABLES", "withGrant": False}],
        "phase=2": [
            {"roleId": "r-id", "privilege": "CREATE_TABLE", "withGrant": False}
        ],
    }


def test_rerun_with_same_input_writes_nothing(spark, folder, target):
    first_result = to_multiset(changes.grant_change_batches(spark, folder, target))
    mtimes = get_file_mtimes(target)
    assert (
        to_multiset(changes.grant_change_batches(spark, folder, target)) == first_result
    )
    assert get_file_mtimes(target) == mtimes


def test_interrupted_job_resumes_after_unrelated_table_changes(
    spark, folder, target, monkeypatch
):
    def crash_on_commit(version):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Version, "commit", crash_on_commit)
        reconcile.reconcile_database_grants(spark, folder, target)
    write_table(
        folder / "api_responses.parquet",
        "api_responses",
        [make_response(1, "role", {})],
    )
    assert reconcile.reconcile_database_grants(spark, folder, target).count() == 2
    assert len(list(Path(target).iterdir())) == 1


@pytest.mark.parametrize(
    "job",
    [
        ingest.scan_roles,
        reconcile.reconcile_memberships,
        state.rename_roles,
        state.refresh_grant_sets,
    ],
)
def test_rerun_of_completed_job_skips_recomputation(
    spark, folder, target, monkeypatch, job
):
    first_result = to_multiset(job(spark, folder, target))
    for action in ("checkpoint", "write"):
        monkeypatch.setattr(type(spark.range(0)), action, None)
    assert to_multiset(job(spark, folder, target)) == first_result


def test_large_requests_are_split_by_batch_size(spark, catalog, target):
    grant_sets = [
        make_grant_set(
            "desired", ["ANY"], scope="warehouse", address=str(i), role_id=str(i)
        )
        for i in range(30)
    ]
    reconcile.reconcile_warehouse_grants(
        spark, catalog(grant_sets=grant_sets), target, batch_size=10
    )
    entries_by_part = dict(
        rows(VersionedOutput(spark, target).read("requests"), "part", "entries")
    )
    assert set(entries_by_part) == {1, 2, 3} and sum(entries_by_part.values()) == 30


def test_deletes_role_unblocked_by_same_plan_and_keeps_unknown_rows_in_state(
    spark, catalog, target
):
    folder = catalog(
        declared_objects=[
            *(
                make_declared_object("recorded", "role", name, name=name)
                for name in ("r", "administered")
            ),
            make_declared_object(
                "recorded", "role_edge", "edge", name="r", child_name="other"
            ),
            make_declared_object("recorded", "newer_kind", "unknown"),
        ],
        grant_sets=[
            make_grant_set("recorded", ["LIST_TABLES"]),
            make_grant_set("recorded", address="unknown", scope="table"),
        ],
        membership_sets=[
            make_membership_set("recorded", name) for name in ("r", "administered")
        ],
        catalog_roles=[
            role("r", ["other"], ["ann"]),
            role("administered", admins=["ann"]),
        ],
        org_members=directory("ann"),
        role_grants=[grant("LIST_TABLES", None)],
    )
    reconcile.reconcile_catalog(spark, folder, target)
    output = VersionedOutput(spark, target)
    assert rows(
        output.read("requests").filter("kind = 'role'"), "address", "action"
    ) == {("r", "delete")}
    assert rows(output.read("findings"), "subject", "code") == {
        ("administered", "blocked")
    }
    assert rows(output.read("declared_objects"), "address") == {
        ("administered",),
        ("unknown",),
    }
    assert rows(output.read("grant_sets"), "address") == {("unknown",)}


def test_new_input_creates_new_version_and_keeps_previous_readable(
    spark, folder, target
):
    previous_df = changes.apply_grant_changes(spark, folder, target)
    write_table(
        folder / "grant_sets.parquet",
        "grant_sets",
        [make_grant_set("desired", ["FUTURE_SELECT"])],
    )
    changes.apply_grant_changes(spark, folder, target)
    assert rows(VersionedOutput(spark, target).read("role_grants"), "privilege") == {
        ("LIST_TABLES",),
        ("FUTURE_SELECT",),
    }
    assert rows(previous_df, "privilege") == {("CREATE_TABLE",)}


def test_retry_rewrites_only_incomplete_tables(spark, target):
    output = VersionedOutput(spark, target)
    numbers_df = spark.range(3)
    with pytest.raises(Exception, match="lost"), output.open("run") as version:
        version.write(
            finished=numbers_df,
            cut_off=numbers_df.filter(F.raise_error("lost").isNull()),
        )
    assert output.latest() is None

    finished_mtimes = get_file_mtimes(target)
    with output.open("run") as version:
        version.write(finished=numbers_df, cut_off=numbers_df)
    assert read_version_tables(output.current()) == {
        "finished": to_multiset(numbers_df),
        "cut_off": to_multiset(numbers_df),
    }
    assert {
        path: mtime
        for path, mtime in get_file_mtimes(target).items()
        if "finished" in path.parent.name
    } == finished_mtimes


def test_reconciliation_resumed_after_each_stage_matches_uninterrupted_run(
    spark, tangle, tmp_path, monkeypatch
):
    baseline_path = str(tmp_path / "unbroken")
    resumed_path = str(tmp_path / "broken")
    expected_summary = to_multiset(
        reconcile.reconcile_catalog(spark, tangle, baseline_path)
    )

    original_write = Version.write
    for last_table in ("grant_changes", "object_plan", "requests"):

        def write_then_crash(version, last_table=last_table, **tables):
            original_write(version, **tables)
            if last_table in tables:
                raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Version, "write", write_then_crash)
            reconcile.reconcile_catalog(spark, tangle, resumed_path)
        assert VersionedOutput(spark, resumed_path).latest() is None
    assert (
        to_multiset(reconcile.reconcile_catalog(spark, tangle, resumed_path))
        == expected_summary
    )
    assert read_version_tables(
        VersionedOutput(spark, resumed_path).current()
    ) == read_version_tables(VersionedOutput(spark, baseline_path).current())
    assert len(list(Path(resumed_path).iterdir())) == 1


def test_next_run_uses_recorded_state(spark, small_catalog, tmp_path):
    planned_path = str(tmp_path / "planned")
    applied_path = str(tmp_path / "applied")
    summary_df = reconcile.reconcile_catalog(spark, small_catalog, planned_path)
    changes.apply_grant_changes(spark, small_catalog, applied_path)

    def sum_adds_and_removes(df, column):
        return df.filter("action IN ('add', 'remove')").agg(F.sum(column)).first()[0]

    assert sum_adds_and_removes(
        VersionedOutput(spark, planned_path).read("requests"), "entries"
    ) == sum_adds_and_removes(summary_df, "changes")
    next_run_tables = Tables(spark, small_catalog, after=[planned_path, applied_path])
    assert reconcile.reconcile_role_edges(spark, next_run_tables).isEmpty()
    assert (
        reconcile.reconcile_database_grants(spark, next_run_tables)
        .filter("action = 'add'")
        .isEmpty()
    )
    assert (
        reconcile.plan_object_changes(spark, next_run_tables)
        .filter("action IN ('create', 'update', 'replace')")
        .isEmpty()
    )


def test_single_scope_job_preserves_state_of_other_scope(spark, catalog, target):
    grant_sets = [
        make_grant_set("recorded", ["LIST_TABLES"]),
        make_grant_set("desired", ["ANY"], scope="warehouse", address="b"),
    ]
    reconcile.reconcile_warehouse_grants(spark, catalog(grant_sets=grant_sets), target)
    recorded_df = VersionedOutput(spark, target).read("grant_sets")
    assert rows(recorded_df, "side", "scope") == {
        ("recorded", "database"),
        ("recorded", "warehouse"),
    }


def test_missing_column_raises_schema_error(spark, folder):
    path = folder / "grant_sets.parquet"
    pq.write_table(pq.read_table(path).drop_columns("privileges"), path)
    with pytest.raises(SchemaError, match="grant_sets: privileges is missing"):
        checks.validate_desired_state(spark, folder)


def test_wrong_column_type_raises_schema_error(spark, folder):
    path = folder / "grant_sets.parquet"
    pq.write_table(
        pq.read_table(path)
        .drop_columns("privileges")
        .append_column("privileges", [["A,B", "C"]]),
        path,
    )
    with pytest.raises(SchemaError, match="privileges"):
        checks.validate_desired_state(spark, folder)


def test_requests_are_in_dependency_order(spark, catalog, target):
    objects = [
        make_declared_object("recorded", "role", "old", name="old", force_destroy=True),
        make_declared_object(
            "recorded", "role_edge", "old-edge", name="old", child_name="other"
        ),
        make_declared_object("desired", "role", "new", name="new"),
        make_declared_object(
            "desired", "role_edge", "new-edge", name="new", child_name="other"
        ),
    ]
    folder = catalog(declared_objects=objects, catalog_roles=[role("old", ["other"])])
    reconcile.reconcile_catalog(spark, folder, target)
    ordered_requests = sorted(
        rows(
            VersionedOutput(spark, target).read("requests"),
            "phase",
            "step",
            "kind",
            "action",
        )
    )
    assert len({row[:2] for row in ordered_requests}) == 4
    assert [row[3] for row in ordered_requests] == ["remove", "delete", "create", "add"]


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
