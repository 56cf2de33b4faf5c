"""Tests for planning object changes, applying them to state and tearing down objects."""

import json

import pytest

from grantscope.jobs.changes import apply_object_changes
from grantscope.jobs.reconcile import destroy_managed_state, plan_object_changes
from grantscope.plans import objects
from grantscope.plans.requests import build_object_requests
from grantscope.sources.tables import Tables
from grantscope.sources.versions import VersionedOutput
from tests.support.results import to_multiset, rows
from tests.support.tables import (
    make_declared_object,
    grant,
    make_grant_set,
    make_membership_set,
    role,
)


def make_renamed_object(kind):
    return [
        make_declared_object(
            "recorded",
            kind,
            kind,
            object_id=f"{kind}-id",
            name="old",
            parent_id="p",
            location="s3://b",
        ),
        make_declared_object("desired", kind, kind, name="new", parent_id="p"),
    ]


@pytest.fixture
def folder(catalog):
    return catalog(
        declared_objects=[
            *make_renamed_object("role"),
            *make_renamed_object("database"),
            *make_renamed_object("warehouse"),
            make_declared_object(
                "desired", "iam_role_mapping", "mapping", parent_id="r", role_arn="arn"
            ),
            make_declared_object(
                "desired", "storage_profile", "profile", name="bucket"
            ),
            make_declared_object("recorded", "role", "busy", name="busy"),
            make_declared_object(
                "recorded", "role", "forced", name="busy", force_destroy=True
            ),
            make_declared_object(
                "recorded", "role_edge", "edge", name="a", child_name="b"
            ),
        ],
        catalog_roles=[role("busy", members=["ann"])],
    )


def test_planned_action_depends_on_object_kind(spark, folder, target):
    assert dict(
        rows(plan_object_changes(spark, folder, target), "address", "action")
    ) == {
        "role": "update",
        "database": "replace",
        "warehouse": "unsupported",
        "mapping": "create",
        "profile": "invalid",
        "busy": "delete",
        "forced": "delete",
    }
    assert rows(
        VersionedOutput(spark, target).read("findings"), "subject", "code", "attribute"
    ) == {
        ("warehouse", "unsupported", "name"),
        ("profile", "invalid", "region,role_arn"),
    }


def test_apply_skips_blocked_invalid_and_unsupported_changes(spark, folder, target):
    apply_object_changes(spark, folder, target)
    output = VersionedOutput(spark, target)
    assert rows(
        output.read("declared_objects"), "address", "object_id", "name", "location"
    ) == {
        ("role", "role-id", "new", "s3://b"),
        ("database", None, "new", None),
        ("warehouse", "warehouse-id", "old", "s3://b"),
        ("mapping", None, "r-arn", None),
        ("busy", None, "busy", None),
        ("edge", None, "a", None),
    }
    assert rows(output.read("findings"), "code") == {
        ("blocked",),
        ("invalid",),
        ("unsupported",),
    }


def test_applying_plan_is_idempotent(spark, tangle):
    state_df = Tables(spark, tangle).declared_objects
    plan = objects.plan_objects(state_df)
    applied_df = objects.apply_object_changes(state_df, plan)
    assert to_multiset(objects.apply_object_changes(applied_df, plan)) == to_multiset(
        applied_df
    )


def test_replace_emits_delete_then_create_requests(spark, folder):
    requests_df = build_object_requests(
        objects.plan_objects(Tables(spark, folder).declared_objects)
    ).filter("kind = 'database'")
    assert {
        (phase, action): json.loads(body)
        for phase, action, body in rows(requests_df, "phase", "action", "body")
    } == {
        (1, "delete"): {
            "object_id": "database-id",
            "name": "old",
            "parent_id": "p",
            "location": "s3://b",
        },
        (2, "create"): {"name": "new", "parent_id": "p"},
    }


def test_teardown_requests_exclude_blocked_roles_and_legacy_rows(
    spark, catalog, target
):
    folder = catalog(
        declared_objects=[
            make_declared_object("recorded", "role", "freed", name="r"),
            make_declared_object("recorded", "role", "administered", name="s"),
            make_declared_object("recorded", "warehouse", "warehouse", object_id="w"),
            make_declared_object(
                "recorded", "storage_profile", "profile", object_id="p"
            ),
            make_declared_object("legacy", "database", "old", name="sales"),
        ],
        grant_sets=[make_grant_set("recorded", ["LIST_TABLES"], address="grants")],
        membership_sets=[
            make_membership_set("recorded", "r"),
            make_membership_set("recorded", "s"),
        ],
        catalog_roles=[role("r", members=["ann"]), role("s", admins=["bob"])],
        role_grants=[grant("LIST_TABLES")],
    )
    destroy_managed_state(spark, folder, target)
    output = VersionedOutput(spark, target)
    phases = dict(rows(output.read("requests"), "address", "phase"))
    assert phases == {
        "grants": 1,
        "r-people": 1,
        "s-people": 1,
        "freed": 2,
        "warehouse": 3,
        "profile": 4,
    }
    assert rows(output.read("findings"), "subject", "code") == {
        ("administered", "blocked"),
        ("old", "needs_upgrade"),
    }
