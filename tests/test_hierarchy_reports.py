"""Test reports on a small role hierarchy against hand-computed results."""

import pytest

from grantscope.jobs import roles
from grantscope.jobs.access import explain_role_paths
from tests.support.results import rows
from tests.support.tables import make_declared_object, grant, role, write_tables


def make_role_edge(side, parent, child, address=None):
    return make_declared_object(
        side, "role_edge", address or f"{parent}/{child}", name=parent, child_name=child
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a diamond under a root with a transitive edge, a 3-cycle with a leaf, a self-loop and an isolated role."""
    return write_tables(
        tmp_path_factory.mktemp("hierarchy"),
        catalog_roles=[
            role("root", ["top", "low"]),
            role("top", ["left", "Right", "left", None, "unknown"]),
            role("left", ["low"]),
            role("Right", ["low"]),
            role("low", members=["ann", "ann", None]),
            role("x", ["y"]),
            role("y", ["Z"]),
            role("Z", ["x", "tail"]),
            role("tail"),
            role("self", ["self"], ["ann"]),
            role("lone", ["unknown", "Lone"]),
            role("tail", ["x"], role_id="theirs", organization_id="other"),
        ],
        role_credentials=[
            {"credential_id": "key", "kind": "service_account", "role_id": "x-id"},
            {"credential_id": "stray", "kind": "service_account", "role_id": "theirs"},
        ],
        role_grants=[
            *(grant("P", None, role_id=f"{name}-id") for name in "xZ"),
            grant("P", False, role_id="x-id"),
            grant("P", True, role_id="y-id"),
            *(
                grant("W", database_id=None, role_id=f"{name}-id")
                for name in ("x", "y", "Z", "tail", "gone")
            ),
            grant("W", database_id=None, role_id="theirs", organization_id="other"),
        ],
        declared_objects=[
            make_role_edge("desired", "low", "root"),
            make_role_edge("recorded", "root", "low"),
            make_role_edge("desired", "x", "y"),
            make_role_edge("desired", "lone", "lone"),
            make_role_edge("desired", "unknown", "new"),
            make_role_edge("desired", "new", "lone"),
            make_role_edge("desired", "tail", "y"),
            make_role_edge("recorded", "Z", "tail", "half"),
            make_role_edge("desired", "Z", None, "half"),
            make_role_edge("desired", "tail", "self"),
        ],
    )


def test_cycles(spark, folder):
    assert rows(roles.role_cycles(spark, folder)) == {
        ("org", "self", "self", 1),
        *(("org", n, "Z", 3) for n in "xyZ"),
    }


def test_connected_components(spark, folder):
    assert rows(roles.role_families(spark, folder)) == {
        *(
            ("org", name, "Right", 5)
            for name in ("root", "top", "left", "Right", "low")
        ),
        *(("org", name, "Z", 4) for name in ("x", "y", "Z", "tail")),
        *(("org", name, name, 1) for name in ("self", "lone")),
        ("other", "tail", "tail", 1),
    }


def test_redundant_edges(spark, folder):
    assert rows(roles.redundant_role_edges(spark, folder)) == {
        ("org", "root", "low", 3),
        ("org", "self", "self", 0),
    }


def test_detects_new_edges_that_create_cycles_in_planned_graph(spark, folder):
    assert rows(roles.planned_edge_cycles(spark, folder)) == {
        ("org", "low", "root", 4),
        ("org", "lone", "lone", 1),
        ("org", "unknown", "new", 3),
        ("org", "new", "lone", 3),
        ("org", "tail", "y", 3),
    }


def test_explain_role_paths_breaks_shortest_path_ties_by_code_point(spark, folder):
    assert rows(
        explain_role_paths(spark, folder),
        "principal_kind",
        "principal_id",
        "role_name",
        "hops",
        "chain",
    ) == {
        ("member", "ann", "low", 0, "low"),
        ("member", "ann", "self", 0, "self"),
        ("member", "ann", "left", 1, "low > left"),
        ("member", "ann", "Right", 1, "low > Right"),
        ("member", "ann", "root", 1, "low > root"),
        ("member", "ann", "top", 2, "low > Right > top"),
        ("credential", "key", "x", 0, "x"),
        ("credential", "key", "Z", 1, "x > Z"),
        ("credential", "key", "y", 2, "x > Z > y"),
    }


def test_duplicate_roles_match_on_all_grants_and_flags(spark, folder):
    assert rows(roles.duplicate_roles(spark, folder)) == {
        ("org", "x-id", "Z-id", 2, 2),
        ("org", "Z-id", "Z-id", 2, 2),
    }
