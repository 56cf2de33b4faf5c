"""Tests for merging polled API responses into the observed tables."""

from grantscope.jobs.access import effective_access
from grantscope.jobs.ingest import advance_catalog
from grantscope.sources.schemas import OBSERVED_TABLE_SCHEMAS
from grantscope.sources.tables import Tables
from tests.support.results import to_multiset, rows
from tests.support.tables import (
    directory,
    grant,
    make_grants_body,
    read_table,
    make_response,
    role,
)


def test_merge_updates_deletes_and_inserts_rows(spark, catalog, target):
    def make_database(database_id):
        return {
            "database_id": database_id,
            "warehouse_id": "w",
            "database_name": database_id,
        }

    folder = catalog(
        storage_profiles=[
            {"storage_profile_id": "p", "bucket": "old", "trust_policy": "{}"}
        ],
        catalog_databases=[
            make_database("d"),
            make_database("dropped"),
            make_database("unpolled"),
        ],
        org_members=directory("ann", "bob"),
        catalog_roles=[role("r", members=["ann"]), role("deleted"), role("unclear")],
        role_credentials=[
            {"credential_id": "c", "kind": "service_account", "role_id": "r-id"}
        ],
        role_grants=[
            grant("OLD"),
            grant("OLD", database_id="dropped"),
            grant("KEPT", None, database_id=None),
        ],
        api_responses=[
            make_response(1, "storage_profile", {"bucket": "new"}, target="p"),
            make_response(2, "database", {"namespace": ["renamed"]}, target="d"),
            make_response(3, "database", None, target="dropped", status=404),
            make_response(
                4, "members", [{"id": "dan", "email": "dan@x"}], target="page-10"
            ),
            make_response(
                5,
                "members",
                [{"id": "ann", "email": "new@x"}, {"id": "cat"}],
                target="page-9",
            ),
            make_response(
                6, "role", {"id": "r-id", "members": [{"id": "bob"}]}, target="renamed"
            ),
            make_response(7, "role", None, target="deleted", status=404),
            make_response(8, "role", {}, target="unclear"),
            make_response(9, "service_account", None, target="c", status=404),
            make_response(10, "grants", make_grants_body("NEW"), target="d"),
            make_response(11, "grants", None, target="dropped", status=404),
            make_response(12, "grants", "[", target="w"),
        ],
    )
    summary = rows(
        advance_catalog(spark, folder, target), "table_name", "kept", "removed", "added"
    )
    merged_tables = Tables(spark, folder, after=[target])
    assert rows(merged_tables.storage_profiles, "bucket", "trust_policy") == {
        ("new", "{}")
    }
    assert rows(merged_tables.catalog_databases, "database_name") == {
        ("renamed",),
        ("unpolled",),
    }
    assert rows(merged_tables.org_members, "pos", "email") == {
        (0, "new@x"),
        (1, "bob@x"),
        (2, None),
        (3, "dan@x"),
    }
    assert rows(merged_tables.catalog_roles, "role_name") == {
        ("renamed",),
        ("unclear",),
    }
    assert rows(
        effective_access(spark, merged_tables), "principal_id", "privilege"
    ) == {("bob", "NEW"), ("bob", "KEPT")}
    assert {("role_grants", 1, 2, 1), ("role_credentials", 0, 1, 0)} <= summary


def test_deletes_and_renames_cascade_to_unpolled_rows(spark, catalog, target):
    folder = catalog(
        catalog_databases=[
            {"database_id": "dropped", "warehouse_id": "w", "database_name": "dropped"}
        ],
        catalog_roles=[role("r", ["child", "unknown"]), role("child"), role("deleted")],
        role_grants=[
            grant("INHERITED"),
            grant("OWN", role_id="child-id"),
            grant("LOST", database_id="dropped"),
            grant("LOST", role_id="deleted-id"),
        ],
        api_responses=[
            make_response(1, "database", None, target="dropped", status=404),
            make_response(
                2, "role", {"id": "child-id", "members": [{"id": "ann"}]}, target="heir"
            ),
            *(
                make_response(seq, "role", None, target=name, status=404)
                for seq, name in ((3, "child"), (4, "deleted"))
            ),
        ],
    )
    advance_catalog(spark, folder, target)
    merged_tables = Tables(spark, folder, after=[target])
    assert rows(merged_tables.role_grants, "privilege") == {("INHERITED",), ("OWN",)}
    assert rows(merged_tables.catalog_roles, "role_name", "children") == {
        ("r", ("unknown", "heir")),
        ("heir", None),
    }


def test_merge_without_responses_is_noop(spark, tangle, catalog, target):
    folder = catalog(
        **{name: read_table(tangle, name) for name in OBSERVED_TABLE_SCHEMAS}
    )
    assert set(
        to_multiset(advance_catalog(spark, folder, target), "removed", "added")
    ) == {(0, 0)}
    original_tables = Tables(spark, folder)
    merged_tables = Tables(spark, folder, after=[target])
    for name in OBSERVED_TABLE_SCHEMAS:
        assert to_multiset(merged_tables.load(name)) == to_multiset(
            original_tables.load(name)
        )


def test_merge_preserves_unique_keys_and_is_idempotent(spark, tangle, target):
    advance_catalog(spark, tangle, target)
    merged_tables = Tables(spark, tangle, after=[target])
    unique_keys = {
        "storage_profiles": ["storage_profile_id"],
        "warehouses": ["warehouse_id", "pos"],
        "org_members": ["member_id", "pos"],
        "catalog_databases": ["database_id", "warehouse_id database_name"],
        "catalog_roles": ["role_id", "role_name"],
        "role_credentials": ["credential_id"],
    }
    for name, keys in unique_keys.items():
        for key in keys:
            assert all(
                None not in row
                for row in rows(
                    merged_tables.load(name), "organization_id", *key.split()
                )
            )
    assert set(
        to_multiset(advance_catalog(spark, merged_tables), "removed", "added")
    ) == {(0, 0)}
