"""Tests for the changes, findings and recorded state of membership and role edge plans."""

import pytest

from grantscope.jobs import inputs
from grantscope.jobs.roles import role_closure
from grantscope.sources.tables import Tables
from tests.support.results import rows
from tests.support.tables import (
    make_declared_object,
    directory,
    make_membership_set,
    role,
)

CHANGE_COLUMNS = ("role_name", "member_id", "with_admin", "action")
STATE_COLUMNS = ("role_name", "admin_members", "members")


@pytest.fixture
def plan(spark, catalog):
    def build_plan(membership_sets, roles, **options):
        folder = catalog(
            membership_sets=membership_sets,
            catalog_roles=roles,
            org_members=directory("ann", "bob"),
        )
        return inputs.membership_plan(Tables(spark, folder), **options)

    return build_plan


def test_admin_promotion_is_planned_as_remove_and_add(plan):
    membership_sets = [
        make_membership_set("desired", "r", admins=["ann"]),
        make_membership_set("recorded", "r", members=["ann"]),
    ]
    result = plan(membership_sets, [role("r", members=["ann"])])
    assert rows(result.changes, *CHANGE_COLUMNS) == {
        ("r", "ann", False, "remove"),
        ("r", "ann", True, "add"),
    }
    assert rows(result.state, *STATE_COLUMNS) == {("r", ("ann@x",), ())}


@pytest.mark.parametrize(
    ("remove_admins", "removed"), [(False, {("bob",)}), (True, {("ann",), ("bob",)})]
)
def test_deleted_membership_keeps_admins_unless_remove_admins_is_set(
    plan, remove_admins, removed
):
    roles = [role("r", admins=["ann"], members=["bob"])]
    result = plan(
        [make_membership_set("recorded", "r")], roles, remove_admins=remove_admins
    )
    assert rows(result.changes, "member_id") == removed
    assert result.state.isEmpty()


def test_unknown_email_blocks_update_but_not_create(plan):
    membership_sets = [
        make_membership_set("desired", "old", members=["ann", "typo"]),
        make_membership_set("recorded", "old", members=["bob"]),
        make_membership_set("desired", "new", members=["ann", "typo"]),
    ]
    result = plan(membership_sets, [role("old", members=["bob"]), role("new")])
    assert rows(result.changes, *CHANGE_COLUMNS) == {("new", "ann", False, "add")}
    assert rows(result.state, *STATE_COLUMNS) == {
        ("old", (), ("bob@x",)),
        ("new", (), ("ann@x",)),
    }
    assert rows(result.findings, "subject", "code", "value") == {
        ("old", "unknown_email", "typo@x"),
        ("new", "unknown_email", "typo@x"),
        ("old", "skipped_role", "unknown_email"),
    }


def test_findings_report_reason_for_each_skipped_role(plan):
    membership_sets = [
        make_membership_set("desired", "absent"),
        make_membership_set("desired", "torn", admins=["ann"]),
        make_membership_set("desired", "torn", members=["ann"], address="elsewhere"),
        make_membership_set(
            "desired", "unfinished", members=["ann"], admin_members=None
        ),
    ]
    result = plan(membership_sets, [role("torn"), role("unfinished")])
    assert result.changes.isEmpty()
    assert result.state.isEmpty()
    assert rows(result.findings, "subject", "code", "value") == {
        ("absent", "absent_role", None),
        ("torn", "skipped_role", "member_conflict"),
        ("unfinished", "skipped_role", "null_list"),
        ("unfinished-people", "missing_required", None),
    }


def test_edge_plan(spark, catalog):
    def make_edge(side, address, child):
        return make_declared_object(
            side, "role_edge", address, name="p", child_name=child
        )

    objects = [
        *(make_edge(side, "same", "a") for side in ("desired", "recorded")),
        make_edge("recorded", "moved", "b"),
        make_edge("desired", "moved", "new"),
        make_edge("recorded", "vanished", "gone"),
        make_edge("recorded", "unnamed", "c"),
        make_edge("desired", "unnamed", None),
    ]
    folder = catalog(
        declared_objects=objects,
        catalog_roles=[role("p", ["a", "b", "c", "undeclared"])],
    )
    result = inputs.edge_plan(Tables(spark, folder))
    assert rows(result.changes, "child_role_name", "action") == {
        ("b", "remove"),
        ("new", "add"),
    }
    assert rows(result.findings, "subject", "code") == {
        ("vanished", "edge_missing"),
        ("unnamed", "missing_required"),
    }
    recorded = dict(
        rows(result.state.filter("side = 'recorded'"), "address", "child_name")
    )
    assert recorded == {"same": "a", "moved": "new", "vanished": "gone", "unnamed": "c"}


def test_role_closure_supports_both_inheritance_directions(spark, catalog):
    folder = catalog(catalog_roles=[role("top", ["bottom", "gone"]), role("bottom")])
    for inheriting_side, expected_pair in {
        "child": ("bottom", "top"),
        "parent": ("top", "bottom"),
    }.items():
        inherited_df = role_closure(spark, folder, heir=inheriting_side).filter(
            "depth > 0"
        )
        assert rows(inherited_df, "role_name", "source_role_name") == {expected_pair}
    with pytest.raises(ValueError, match="heir"):
        role_closure(spark, folder, heir="sibling")
