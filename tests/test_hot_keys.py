"""Join output for hot keys is spread across all partitions, and access reports never enumerate a cycle's role pairs."""

import pytest
from pyspark.sql import functions as F

from grantscope.audit import access
from grantscope.audit.hierarchy import AcyclicHierarchy
from grantscope.jobs import access as access_jobs
from grantscope.jobs.learning import mine_roles
from grantscope.jobs.roles import role_blast_radius
from grantscope.operators import graph
from grantscope.operators.skew import ROWS_PER_TASK_SETTING
from grantscope.sources.tables import Tables
from tests.support.results import to_multiset, create_df, rows
from tests.support.tables import make_declared_object, grant, make_grant_set, role


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "100000")
    return session


def make_role_cycle(size: int) -> list[dict]:
    return [role(f"r{i}", [f"r{(i + 1) % size}"], [f"p{i}"]) for i in range(size)]


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in rows(df.groupBy(F.spark_partition_id()).count())]


def test_join_through_hub_node_is_spread_across_partitions(session, monkeypatch):
    fan_out, joined_dfs = graph.fan_out, []

    def fan_out_spy(*args):
        joined_dfs.append(fan_out(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(graph, "fan_out", fan_out_spy)
    inbound_df = session.range(1000).selectExpr(
        "0 AS graph", "string(id) AS source", "'hub' AS target"
    )
    edges_df = inbound_df.union(
        inbound_df.selectExpr("graph", "target", "'after ' || source")
    )
    assert graph.shortest_paths(edges_df).count() == 1_002_000
    partition_sizes = count_rows_per_partition(joined_dfs[0])
    assert (
        sum(partition_sizes) == 1_000_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 300_000
    )


def test_role_with_many_members_and_ancestors_is_spread_across_partitions(session):
    hub_rows = [("org", "hub", str(i)) for i in range(1000)]
    members_df = create_df(
        session, hub_rows, "organization_id string, role_id string, principal_id string"
    )
    lineage_df = members_df.withColumnRenamed("principal_id", "ancestor_id")
    partition_sizes = count_rows_per_partition(
        access.propagate_to_ancestors(members_df, lineage_df).filter("role_id != 'hub'")
    )
    assert (
        sum(partition_sizes) == 1_000_000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 300_000
    )


def test_count_reports_collapse_role_cycle_into_one_node(spark, catalog, monkeypatch):
    size = 5000
    folder = catalog(
        catalog_roles=make_role_cycle(size),
        role_grants=[
            grant("FUTURE_SELECT", role_id=f"r{i}-id", database_id=f"d{i}")
            for i in range(size)
        ],
        catalog_databases=[
            {"database_id": "d7", "warehouse_id": "w", "database_name": "seven"}
        ],
    )
    hierarchy = AcyclicHierarchy.of(Tables(spark, folder).catalog_roles)
    assert hierarchy.lineage.isEmpty()
    monkeypatch.setattr(AcyclicHierarchy, "of", lambda roles: hierarchy)
    assert to_multiset(
        role_blast_radius(spark, folder), "descendants", "member_count"
    ) == {(size - 1, size): size}
    assert to_multiset(
        access_jobs.top_privileged_principals(spark, folder), "permissions"
    ) == {(size,): 10}
    assert rows(access_jobs.database_access_review(spark, folder), "readers") == {
        (size,)
    }


def test_effective_access_and_role_mining_collapse_role_cycle_into_one_node(
    spark, catalog, monkeypatch
):
    size = 50
    grants = [
        grant("LIST_TABLES", with_grant=i == 7, role_id=f"r{i}-id") for i in range(size)
    ]
    folder = catalog(catalog_roles=make_role_cycle(size), role_grants=grants)
    hierarchy = AcyclicHierarchy.of(Tables(spark, folder).catalog_roles)
    fan_out = access.fan_out
    join_row_counts = []

    def fan_out_spy(*args):
        joined_df = fan_out(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(AcyclicHierarchy, "of", lambda roles: hierarchy)
    monkeypatch.setattr(access, "fan_out", fan_out_spy)
    result = access_jobs.effective_access(spark, folder)
    assert to_multiset(result, "privilege", "with_grant") == {
        ("LIST_TABLES", True): size
    }
    assert sum(join_row_counts) == size
    assert to_multiset(mine_roles(spark, folder), "record", "role_id") == {
        ("assignment", "r0-id"): size,
        ("grant", "r0-id"): 1,
    }


def test_plan_that_splits_cycle_loses_only_access_that_is_no_longer_inherited(
    spark, catalog
):
    # a and b still form a cycle; c leaves it but remains a descendant. b loses a grant that a also has.
    folder = catalog(
        catalog_roles=[
            role("a", ["b"], ["ann"]),
            role("b", ["a", "c"], ["bo"]),
            role("c", ["a"], ["cy"]),
        ],
        role_grants=[
            grant("LIST_TABLES", role_id="a-id"),
            grant("LIST_TABLES", role_id="b-id"),
            grant("CREATE_TABLE", role_id="c-id"),
        ],
        declared_objects=[
            make_declared_object(
                "recorded", "role_edge", "back", name="c", child_name="a"
            )
        ],
        grant_sets=[make_grant_set("desired", ["FUTURE_SELECT"], role_id="b-id")],
    )
    assert rows(
        access_jobs.plan_access_impact(spark, folder),
        "principal_id",
        "privilege",
        "impact",
    ) == {
        *((principal_id, "CREATE_TABLE", "lost") for principal_id in ("ann", "bo")),
        *(
            (principal_id, "FUTURE_SELECT", "gained")
            for principal_id in ("ann", "bo", "cy")
        ),
    }
