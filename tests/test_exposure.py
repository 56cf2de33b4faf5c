"""Test exposure through shared storage against hand-computed results."""

from grantscope.audit import exposure
from grantscope.jobs.storage import storage_exposure
from tests.support.results import to_multiset, rows
from tests.support.tables import grant, role

READ, WRITE = "FUTURE_SELECT", "FUTURE_UPDATE"


def make_database(name, location, **columns):
    return {
        "database_id": name,
        "warehouse_id": "w",
        "database_name": name,
        "location": location,
        **columns,
    }


def test_access_exposes_equal_and_nested_paths_across_organizations(spark, catalog):
    other_org = {"organization_id": "other"}
    folder = catalog(
        catalog_databases=[
            make_database("top", "s3://b/a//"),
            make_database("mid", "s3://b/a/m"),
            make_database("low", "s3://b/a/m/x/y", warehouse_id="w2"),
            make_database("twin", "s3://b/a/m/x/y/", **other_org),
            make_database("beside", "s3://b/a_copy"),
            *(
                make_database(f"nowhere{i}", location)
                for i, location in enumerate([None, None, "", "/"])
            ),
        ],
        catalog_roles=[
            role("r", ["heir"]),
            role("heir", ["r"], ["ann"]),
            role("wide", members=["bo"]),
            role("theirs", members=["ann"], **other_org),
            role("bot"),
        ],
        role_credentials=[
            {"credential_id": "key", "kind": "service_account", "role_id": "bot-id"}
        ],
        role_grants=[
            *(
                grant(READ, with_grant, database_id="top")
                for with_grant in (True, False, None)
            ),
            grant(READ, database_id="mid", role_id="heir-id"),
            grant(READ, database_id="low"),
            grant(READ, database_id="nowhere2"),
            grant("LIST_TABLES", database_id="top", role_id="bot-id"),
            grant(READ, warehouse_id="w2", database_id="low", role_id="bot-id"),
            grant(WRITE, database_id=None, role_id="wide-id"),
            grant(READ, database_id="twin", role_id="theirs-id", **other_org),
        ],
    )
    # ann's own grant on "low" references the wrong warehouse, so it is ignored.
    assert rows(storage_exposure(spark, folder)) == {
        ("org", "low", READ, "org", "member", "ann", 2, "mid"),
        ("other", "twin", READ, "org", "member", "ann", 2, "mid"),
        ("org", "low", WRITE, "org", "member", "bo", 2, "mid"),
        ("other", "twin", WRITE, "org", "member", "bo", 2, "mid"),
        ("org", "low", READ, "other", "member", "ann", 1, "twin"),
        ("other", "twin", READ, "org", "credential", "key", 1, "low"),
    }


def test_databases_sharing_a_path_are_not_joined_pairwise(spark, catalog, monkeypatch):
    size = 2000
    fan_out = exposure.fan_out
    join_row_counts = []

    def fan_out_spy(*args):
        joined_df = fan_out(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(exposure, "fan_out", fan_out_spy)
    folder = catalog(
        catalog_databases=[
            make_database(f"d{i:04d}", "s3://b/all") for i in range(size)
        ],
        catalog_roles=[role("r", members=["ann"]), role("wide", members=["bo"])],
        role_grants=[
            *(grant(READ, database_id=f"d{i:04d}") for i in range(1, size, 2)),
            grant(READ, database_id=None, role_id="wide-id"),
        ],
    )
    result = storage_exposure(spark, folder)
    assert to_multiset(result, "principal_id", "routes", "via_database_id") == {
        ("ann", size // 2, "d0001"): size // 2
    }
    assert max(join_row_counts) < 2 * size
