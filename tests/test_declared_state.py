"""Test validation and flattening of declared state against hand-computed results. All users are fictional."""

from grantscope.jobs import checks, inventory
from tests.support.results import rows
from tests.support.tables import (
    make_declared_object,
    directory,
    make_grant_set,
    make_membership_set,
    role,
)

FINDING_COLUMNS = ("kind", "address", "attribute", "code", "value")
ID_COLUMNS = ("warehouse_id", "database_id", "role_id")


def test_required_attributes_reject_nulls_and_accept_empty_values(spark, catalog):
    required = {
        "storage_profile": "name region role_arn",
        "warehouse": "name parent_id",
        "database": "name parent_id",
        "service_account": "name parent_id",
        "role": "name",
        "role_edge": "name child_name",
        "iam_role_mapping": "parent_id role_arn",
    }
    empty_attributes = dict.fromkeys(
        ["name", "region", "role_arn", "parent_id", "child_name"], ""
    )
    null_ids = dict.fromkeys(ID_COLUMNS)
    folder = catalog(
        declared_objects=[
            *(
                make_declared_object(side, kind, kind)
                for kind in [*required, "table"] * 2
                for side in ("desired", "recorded")
            ),
            *(
                make_declared_object(
                    "desired", kind, f"blank {kind}", **empty_attributes
                )
                for kind in required
            ),
        ],
        grant_sets=[
            *(
                make_grant_set(
                    "desired", scope=scope, address=f"{scope}_grants", **null_ids
                )
                for scope in ("database", "warehouse")
            ),
            make_grant_set("desired"),
        ],
        membership_sets=[
            {"side": "desired", "address": "membership"},
            make_membership_set("desired", ""),
        ],
    )
    required |= {
        "database_grants": "warehouse_id database_id role_id",
        "warehouse_grants": "warehouse_id role_id",
        "membership": "role_name admin_members members",
    }
    expected = {
        (kind, kind, name, "missing_required", None)
        for kind in required
        for name in required[kind].split()
    }
    assert (
        rows(checks.validate_desired_state(spark, folder), *FINDING_COLUMNS) == expected
    )
    assert rows(checks.validate_required(spark, folder), *FINDING_COLUMNS) == expected


def test_invalid_privileges_and_conflicts_do_not_mask_other_findings(spark, catalog):
    folder = catalog(
        grant_sets=[
            make_grant_set(
                "desired",
                [None, "list_tables", None, "LIST_TABLES"],
                ["LIST_DATABASES"],
                role_id=None,
            ),
            make_grant_set(
                "desired", ["ANYTHING"], [None], scope="warehouse", address="b"
            ),
            make_grant_set("recorded", ["ANYTHING"]),
        ],
        membership_sets=[
            make_membership_set(
                "desired", None, ["ann", "ann", "Bo"], ["ann", "bo"], address="c"
            ),
            {
                **make_membership_set("desired", "r", address="d"),
                "admin_members": [None, "cy@x"],
                "members": [None],
            },
            make_membership_set("desired", "r", members=["cy"], address="e"),
            make_membership_set("recorded", "r", ["ann"], ["ann"]),
        ],
    )
    assert rows(checks.validate_desired_state(spark, folder), *FINDING_COLUMNS) == {
        ("database_grants", "a", "role_id", "missing_required", None),
        ("database_grants", "a", "privileges", "null_privilege", None),
        ("database_grants", "a", "privileges", "unknown_privilege", "list_tables"),
        (
            "database_grants",
            "a",
            "privileges_with_grant",
            "unknown_privilege",
            "LIST_DATABASES",
        ),
        ("warehouse_grants", "b", "privileges_with_grant", "null_privilege", None),
        ("membership", "c", "role_name", "missing_required", None),
        ("membership", "c", "members", "member_conflict", "ann@x"),
    }
    assert rows(checks.membership_conflicts(spark, folder)) == {("org", "c", "ann@x")}


def test_explode_grants_skips_incomplete_rows_and_deduplicates_per_side_and_flag(
    spark, catalog
):
    folder = catalog(
        grant_sets=[
            make_grant_set("desired", ["P", "P", None, "p"], ["P"]),
            make_grant_set("desired", ["P"], address="twin"),
            make_grant_set("recorded", None, ["P"], scope="warehouse"),
            make_grant_set("recorded", [], [], address="empty"),
            make_grant_set("legacy", ["OLD"]),
            *(
                make_grant_set(
                    "desired", ["X"], address=null_column, **{null_column: None}
                )
                for null_column in ID_COLUMNS
            ),
        ]
    )
    assert rows(inventory.explode_grants(spark, folder)) == {
        ("org", "desired", "database", "w", "d", "r-id", "P", False),
        ("org", "desired", "database", "w", "d", "r-id", "P", True),
        ("org", "desired", "database", "w", "d", "r-id", "p", False),
        ("org", "recorded", "warehouse", "w", None, "r-id", "P", True),
    }


def test_members_are_deduplicated_per_admin_flag_and_resolved_to_last_exact_match(
    spark, catalog
):
    folder = catalog(
        org_members=[
            {"member_id": "again", "email": "ann@x", "pos": 9},
            *directory("ann", "bo"),
            {**directory("cy")[0], "organization_id": "other"},
        ],
        membership_sets=[
            make_membership_set("desired", "r", ["ann"], ["ann", "ann", "Bo", " bo"]),
            make_membership_set(
                "desired",
                "r",
                members=["ann", "cy"],
                admin_members=[None],
                address="twin",
            ),
            make_membership_set("desired", None, ["bo"]),
            make_membership_set("recorded", "r", members=["bo"], admin_members=None),
        ],
    )
    resolved = {
        ("ann@x", True, "again", True),
        ("ann@x", False, "again", True),
        *((email, False, None, False) for email in ("Bo@x", " bo@x", "cy@x")),
    }
    assert rows(inventory.resolve_members(spark, folder)) == {
        ("org", "r", *row) for row in resolved
    }
    assert rows(inventory.explode_memberships(spark, folder)) == {
        ("org", "recorded", "r", "bo@x", False),
        *(("org", "desired", "r", *row[:2]) for row in resolved),
    }


def test_role_members_are_collected_as_sorted_sets(spark, catalog):
    incomplete_members = [
        {"member_id": None, "email": "b@x"},
        {"member_id": "a", "email": None, "with_admin": True},
        None,
    ]
    roles = [
        role("full", members=["é", "zed", "Zed", "ann", "zed"], admins=["zed"]),
        role("odd", role_members=incomplete_members),
        role("bare", role_members=None),
    ]
    assert rows(inventory.collect_memberships(spark, catalog(catalog_roles=roles))) == {
        ("org", "full", "zed@x", "Zed@x,ann@x,zed@x,é@x"),
        ("org", "odd", "", "b@x"),
        ("org", "bare", "", ""),
    }
