"""Test that changes to an object's ID or name cascade to all of its dependents in dependency order."""

from grantscope.jobs.reconcile import plan_cascading_changes
from tests.support.results import query_duckdb, rows
from tests.support.tables import (
    make_declared_object,
    grant,
    make_grant_set,
    make_membership_set,
    role,
)

STEP_COLUMNS = ("step", "action", "kind", "address", "subject", "becomes", "privileges")
LIST, DROP = "LIST_TABLES", "FUTURE_DROP_TABLE"

REPLACED_DATABASE = [
    make_declared_object(
        "recorded", "database", "db", object_id="d", name="old", parent_id="w"
    ),
    make_declared_object("desired", "database", "db", name="new", parent_id="w"),
]


def make_for_both_sides(row_factory):
    return [row_factory("desired"), row_factory("recorded")]


def make_catalog_with_dependents(declared_objects, roles):
    """Build catalog tables in which a grant, a credential, a membership and a role edge reference role `r`."""
    return {
        "declared_objects": [
            *declared_objects,
            *make_for_both_sides(
                lambda side: make_declared_object(
                    side, "service_account", "bot", name="bot", parent_id="r-id"
                )
            ),
            *make_for_both_sides(
                lambda side: make_declared_object(
                    side, "role_edge", "edge", name="top", child_name="r"
                )
            ),
        ],
        "grant_sets": make_for_both_sides(lambda side: make_grant_set(side, [LIST])),
        "membership_sets": make_for_both_sides(
            lambda side: make_membership_set(side, "r", members=["ann"])
        ),
        "role_grants": [grant(LIST)],
        "catalog_roles": roles,
    }


def make_role_declarations(desired_name="r", desired_at="role"):
    return [
        make_declared_object("recorded", "role", "role", object_id="r-id", name="r"),
        make_declared_object("desired", "role", desired_at, name=desired_name),
    ]


def test_unchanged_role_produces_empty_plan(spark, catalog):
    assert plan_cascading_changes(
        spark,
        catalog(**make_catalog_with_dependents(make_role_declarations(), [role("r")])),
    ).isEmpty()


def test_replacing_database_restores_desired_and_undeclared_grants(spark, catalog):
    folder = catalog(
        declared_objects=REPLACED_DATABASE,
        grant_sets=[
            make_grant_set("desired", [DROP]),
            make_grant_set("recorded", [LIST], address="b", role_id="dropped"),
        ],
        role_grants=[
            grant(LIST),
            grant(LIST, role_id="dropped"),
            grant(LIST, role_id="by-hand"),
            grant(LIST, database_id="untouched"),
        ],
    )
    assert rows(plan_cascading_changes(spark, folder), *STEP_COLUMNS) == {
        (1, "revoke", "database_grants", None, "w/d/r-id", None, LIST),
        (1, "revoke", "database_grants", None, "w/d/dropped", None, LIST),
        (1, "revoke", "database_grants", None, "w/d/by-hand", None, LIST),
        (2, "delete", "database", "db", "d", None, None),
        (4, "create", "database", "db", "d", "${db}", None),
        (5, "grant", "database_grants", "a", "w/d/r-id", "w/${db}/r-id", DROP),
        (5, "grant", "database_grants", None, "w/d/by-hand", "w/${db}/by-hand", LIST),
    }


def test_invalid_declaration_is_not_applied_and_existing_access_is_preserved(
    spark, catalog
):
    folder = catalog(
        declared_objects=REPLACED_DATABASE,
        grant_sets=[
            make_grant_set("desired", ["list_tables"]),
            make_grant_set("desired", [DROP], address="same-key"),
            make_grant_set("desired", [LIST], address="b", role_id=None),
            make_grant_set("recorded", [LIST], address="b", role_id="other"),
        ],
        role_grants=[grant(LIST), grant(LIST, role_id="other")],
    )
    attach_steps_df = plan_cascading_changes(spark, folder).filter("step = 5")
    assert rows(attach_steps_df, "action", "address", "becomes", "privileges") == {
        ("grant", None, "w/${db}/r-id", LIST),
        ("hold_back", "a", "w/${db}/r-id", None),
        ("grant", None, "w/${db}/other", LIST),
    }


def test_moving_database_migrates_grants_to_new_warehouse(spark, catalog):
    moved_database = [
        REPLACED_DATABASE[0],
        make_declared_object("desired", "database", "db", name="old", parent_id="w2"),
    ]
    plan_df = plan_cascading_changes(
        spark, catalog(declared_objects=moved_database, role_grants=[grant(LIST)])
    )
    assert rows(plan_df.filter("step = 5"), "becomes") == {("w2/${db}/r-id",)}


def test_rename_updates_only_name_based_references(spark, catalog):
    assert rows(
        plan_cascading_changes(
            spark,
            catalog(
                **make_catalog_with_dependents(make_role_declarations("s"), [role("r")])
            ),
        ),
        *STEP_COLUMNS
    ) == {
        (3, "rename", "role", "role", "r", "s", None),
        (3, "retarget", "membership", "r-people", "r", "s", None),
        (3, "retarget", "role_edge", "edge", "top/r", "top/s", None),
    }


def test_rejected_rename_does_not_cascade(spark, catalog):
    assert plan_cascading_changes(
        spark,
        catalog(
            **make_catalog_with_dependents(
                make_role_declarations("s"), [role("r"), role("s")]
            )
        ),
    ).isEmpty()


def test_manually_recreated_role_is_adopted_and_missing_dependents_are_restored(
    spark, catalog
):
    roles = [role("r", role_id="fresh"), role("top", ["r"])]
    assert rows(
        plan_cascading_changes(
            spark,
            catalog(**make_catalog_with_dependents(make_role_declarations(), roles)),
        ),
        *STEP_COLUMNS
    ) == {
        (1, "revoke", "database_grants", None, "w/d/r-id", None, LIST),
        (1, "delete", "service_account", "bot", "r-id", None, None),
        (4, "adopt", "role", "role", "r-id", "fresh", None),
        (5, "grant", "database_grants", "a", "w/d/r-id", "w/d/fresh", LIST),
        (5, "create", "service_account", "bot", "r-id", "fresh", None),
        (5, "add", "membership", "r-people", "r", "r", None),
    }


def test_replaced_role_is_detached_before_deletion(spark, catalog):
    folder = catalog(
        **make_catalog_with_dependents(
            make_role_declarations(desired_at="next"), [role("r"), role("top", ["r"])]
        )
    )
    assert rows(plan_cascading_changes(spark, folder), "step", "action", "kind") == {
        (1, "revoke", "database_grants"),
        (1, "delete", "service_account"),
        (1, "remove", "membership"),
        (1, "remove", "role_edge"),
        (2, "delete", "role"),
        (4, "create", "role"),
        (5, "grant", "database_grants"),
        (5, "create", "service_account"),
        (5, "add", "membership"),
        (5, "add", "role_edge"),
    }


def test_replacing_role_preserves_undeclared_members_and_edges(spark, catalog):
    roles = [
        role("r", ["below"], members=["ann"]),
        role("other", ["below"], members=["bob"]),
    ]
    folder = catalog(
        declared_objects=make_role_declarations(desired_at="next"), catalog_roles=roles
    )
    assert rows(
        plan_cascading_changes(spark, folder).filter("address IS NULL"),
        "step",
        "action",
        "subject",
    ) == {
        (1, "remove", "r"),
        (1, "remove", "r/below"),
        (5, "add", "r"),
        (5, "add", "r/below"),
    }


def test_grant_with_multiple_causes_is_deduplicated(spark, catalog):
    folder = catalog(
        **make_catalog_with_dependents(
            [*make_role_declarations(), *REPLACED_DATABASE], roles=[]
        )
    )
    assert rows(
        plan_cascading_changes(spark, folder).filter("action = 'grant'"),
        "becomes",
        "causes",
    ) == {("w/${db}/${role}", "database_replaced:db,role_vanished:role")}


def test_placeholder_ids_are_created_before_they_are_referenced(spark, medium_catalog):
    steps = rows(
        plan_cascading_changes(spark, medium_catalog), "organization_id", *STEP_COLUMNS
    )
    created_ids = {(row[0], row[6]) for row in steps if row[1] == 4}
    referenced_ids = {
        (row[0], segment)
        for row in steps
        if row[1] == 5
        for segment in row[6].split("/")
        if segment.startswith("${")
    }
    assert referenced_ids and referenced_ids <= created_ids

    deleted_database_ids = {
        row[5] for row in steps if row[1:4] == (2, "delete", "database")
    }
    grant_keys = query_duckdb(
        medium_catalog,
        "SELECT DISTINCT warehouse_id, database_id, role_id FROM role_grants",
    )
    expected_revokes = {
        "/".join(key) for key in rows(grant_keys) if key[1] in deleted_database_ids
    }
    assert expected_revokes and expected_revokes <= {
        row[5] for row in steps if row[2] == "revoke"
    }
