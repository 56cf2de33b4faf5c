"""Test the changes, skipped keys and recorded state of a grant plan."""

import json

import pytest

from grantscope.catalog.grants import collect_grants
from grantscope.jobs import inputs
from grantscope.jobs.checks import validate_documented_privileges, validate_privileges
from grantscope.plans.requests import grant_requests
from grantscope.sources.tables import Tables
from tests.support.results import rows
from tests.support.tables import grant, make_grant_set, role

LIST = "LIST_TABLES"
CREATE = "CREATE_TABLE"
MODIFY = "MODIFY_DATABASE"
DROP = "FUTURE_DROP_TABLE"
CHANGE_COLUMNS = ("role_id", "privilege", "with_grant", "action", "phase")


@pytest.fixture
def plan(spark, catalog):
    return lambda **tables: inputs.grant_plan(Tables(spark, catalog(**tables)))


def test_created_grants_round_trip_to_declared_sets(spark, catalog):
    declared = [
        ("database", [DROP], None),
        ("database", None, [MODIFY]),
        ("database", [DROP], [MODIFY]),
        ("database", [MODIFY, CREATE], [LIST]),
        ("database", [LIST], [LIST]),
        ("warehouse", [DROP], None),
        ("warehouse", None, ["FUTURE_MODIFY_DATABASE"]),
        ("warehouse", [DROP], ["FUTURE_MODIFY_DATABASE"]),
        (
            "warehouse",
            ["MODIFY_WAREHOUSE", "FUTURE_LIST_TABLES"],
            ["FUTURE_MODIFY_DATABASE"],
        ),
    ]
    grant_sets = [
        make_grant_set(
            "desired",
            privileges,
            grantable,
            scope=scope,
            address=str(i),
            role_id=str(i),
        )
        for i, (scope, privileges, grantable) in enumerate(declared)
    ]
    result = collect_grants(
        inputs.next_grants(Tables(spark, catalog(grant_sets=grant_sets)))
    )
    assert rows(
        result, "role_id", "database_id", "privileges", "privileges_with_grant"
    ) == {
        (
            str(i),
            "d" if scope == "database" else None,
            tuple(sorted(privileges or [])),
            tuple(grantable or []),
        )
        for i, (scope, privileges, grantable) in enumerate(declared)
    }


def test_recorded_key_is_diffed_against_catalog_and_undeclared_keys_are_ignored(plan):
    result = plan(
        grant_sets=[
            make_grant_set("desired", [CREATE, DROP], [MODIFY]),
            make_grant_set("recorded", [DROP]),
        ],
        role_grants=[
            grant(LIST),
            grant(CREATE, None),
            grant(MODIFY),
            grant(LIST, role_id="undeclared"),
        ],
    )
    assert rows(result.changes, *CHANGE_COLUMNS) == {
        ("r-id", LIST, False, "remove", 1),
        ("r-id", MODIFY, False, "remove", 1),
        ("r-id", MODIFY, True, "add", 2),
        ("r-id", DROP, False, "add", 2),
    }
    assert rows(result.state, "side", "privileges") == {("recorded", (CREATE, DROP))}
    assert result.findings.isEmpty()


def test_changing_role_moves_all_grants_to_new_role(plan):
    result = plan(
        grant_sets=[
            make_grant_set("desired", [LIST], role_id="new"),
            make_grant_set("recorded", [LIST]),
        ],
        role_grants=[grant(LIST), grant(DROP, role_id="new")],
    )
    assert rows(result.changes, *CHANGE_COLUMNS) == {
        ("r-id", LIST, False, "remove", 1),
        ("new", LIST, False, "add", 2),
    }


def test_deleted_declaration_revokes_all_grants_and_is_removed_from_state(plan):
    result = plan(
        grant_sets=[make_grant_set("recorded", [])], role_grants=[grant(LIST, True)]
    )
    assert rows(result.changes, *CHANGE_COLUMNS) == {("r-id", LIST, True, "remove", 1)}
    assert result.state.isEmpty()


def test_unknown_privilege_skips_entire_key(plan):
    result = plan(
        grant_sets=[
            make_grant_set("desired", ["list_tables"]),
            make_grant_set("recorded", [LIST]),
            make_grant_set("desired", [DROP], address="b"),
        ],
        role_grants=[grant(LIST)],
    )
    assert result.changes.isEmpty()
    assert rows(result.state, "address", "privileges") == {("a", (LIST,))}
    assert rows(result.findings, "subject", "code", "value") == {
        ("a", "unknown_privilege", "list_tables"),
        ("a", "skipped_key", "w/d/r-id"),
        ("b", "skipped_key", "w/d/r-id"),
    }


def test_desired_row_with_null_id_skips_its_address(plan):
    result = plan(
        grant_sets=[
            make_grant_set("desired", [DROP], role_id=None),
            make_grant_set("recorded", [LIST]),
        ],
        role_grants=[grant(LIST)],
    )
    assert result.changes.isEmpty()
    assert rows(result.state, "role_id", "privileges") == {("r-id", (LIST,))}
    assert rows(result.findings, "attribute", "code") == {
        ("role_id", "missing_required")
    }


def test_legacy_rows_are_treated_as_recorded_if_names_resolve(plan):
    result = plan(
        grant_sets=[
            make_grant_set(
                "legacy",
                [LIST],
                role_name="r",
                database_name="sales",
                role_id=None,
                database_id=None,
            ),
            make_grant_set(
                "legacy",
                [LIST],
                role_name="gone",
                database_name="sales",
                role_id="other",
                address="b",
            ),
        ],
        role_grants=[grant(LIST), grant(LIST, role_id="other")],
        catalog_roles=[role("r")],
        catalog_databases=[
            {"database_id": "d", "warehouse_id": "w", "database_name": "sales"}
        ],
    )
    assert rows(result.changes, *CHANGE_COLUMNS) == {("r-id", LIST, False, "remove", 1)}
    assert rows(result.state, "address", "side") == {("b", "legacy")}
    assert rows(result.findings, "subject", "code", "value") == {
        ("b", "unresolved_legacy", "gone")
    }


def test_validation_reports_every_invalid_privilege(spark, catalog):
    folder = catalog(
        grant_sets=[
            make_grant_set(
                "desired", [None, "list_tables", "FUTURE_MANAGE_GRANTS_TABLE"]
            )
        ]
    )
    invalid = {(None,), ("list_tables",)}
    assert rows(validate_privileges(spark, folder), "value") == {
        *invalid,
        ("FUTURE_MANAGE_GRANTS_TABLE",),
    }
    assert rows(validate_documented_privileges(spark, folder), "value") == invalid


def test_large_target_is_split_into_batches_with_each_change_exactly_once(plan):
    grant_sets = [
        make_grant_set("desired", [LIST], address=str(i), role_id=str(i))
        for i in range(400)
    ]
    batches = rows(
        grant_requests(plan(grant_sets=grant_sets).changes, batch_size=100),
        "part",
        "entries",
        "body",
    )
    assert sorted(part for part, _, _ in batches) == [1, 2, 3, 4]
    assert all(
        entry_count == len(json.loads(body)) < 150 for _, entry_count, body in batches
    )
    assert sorted(
        int(entry["roleId"]) for _, _, body in batches for entry in json.loads(body)
    ) == list(range(400))
