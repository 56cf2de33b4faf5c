"""Shuffle and broadcast volumes scale with a job's inputs, not with the intermediate pairs it generates."""

from dataclasses import dataclass

import pytest

from grantscope.jobs import (
    access,
    checks,
    handover,
    history,
    ingest,
    learning,
    reconcile,
    roles,
)
from grantscope.operators import joins, skew
from tests.support.results import to_multiset, create_df, rows
from tests.support.tables import (
    make_declared_object,
    directory,
    grant,
    make_grant_set,
    make_membership_set,
    make_response,
    role,
)

SIZE = 40
PEOPLE = [f"p{i}" for i in range(SIZE)]
DATABASES = [f"d{i}" for i in range(SIZE)]
PRIVILEGES = ["FUTURE_SELECT", "FUTURE_UPDATE", "LIST_TABLES"]
GRANTS = [
    grant(privilege, role_id=f"{name}-id", database_id=database)
    for name in "abc"
    for database in DATABASES
    for privilege in PRIVILEGES
]
# Every member has three roles, each of which has the same privileges on every database.
DENSE_CATALOG = {
    "catalog_roles": [role(name, members=PEOPLE) for name in "abc"],
    "catalog_databases": [
        {"database_id": name, "warehouse_id": "w", "database_name": name}
        for name in DATABASES
    ],
    "role_grants": GRANTS,
}


@dataclass(frozen=True)
class Exchange:
    """Metrics and column types of a shuffle exchange, or of a broadcast exchange if `partitions` is 0."""

    rows: int
    partitions: int
    types: dict[str, str]


def find_exchanges(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from find_exchanges(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from find_exchanges(node.plan())
    elif node.nodeName() in ("Exchange", "BroadcastExchange"):
        types = {
            field.name(): field.dataType().simpleString()
            for field in node.schema().fields()
        }
        if node.nodeName() == "Exchange":
            yield Exchange(
                node.metrics().apply("shuffleRecordsWritten").value(),
                node.numPartitions(),
                types,
            )
        else:
            yield Exchange(node.metrics().apply("numOutputRows").value(), 0, types)
    children = node.children()
    for i in range(children.size()):
        yield from find_exchanges(children.apply(i))


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def run(session, catalog, monkeypatch):
    """Run a job on the dense catalog with optional table overrides, returning its result and all of its exchanges."""
    df_class, exchanges = type(session.range(0)), []
    checkpoint = df_class.checkpoint
    write = df_class.write.fget

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        exchanges.extend(find_exchanges(df._jdf.queryExecution().executedPlan()))
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(
        df_class, "write", property(lambda df: write(checkpoint_spy(df)))
    )
    return lambda job, **tables: (
        checkpoint_spy(job(session, catalog(**DENSE_CATALOG | tables))).toArrow(),
        exchanges,
    )


def test_similar_roles_does_not_broadcast_grants(session, run):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    result, exchanges = run(roles.similar_roles, role_grants=GRANTS[1:])
    assert rows(result, "role_id_a", "role_id_b", "shared") == {
        ("a-id", "b-id", 119),
        ("a-id", "c-id", 119),
        ("b-id", "c-id", 120),
    }
    assert all(
        exchange.rows < SIZE for exchange in exchanges if not exchange.partitions
    )


def test_access_history_does_not_shuffle_principal_target_pairs(run):
    result, exchanges = run(history.access_history)
    assert len(rows(result)) == SIZE * SIZE * len(PRIVILEGES)
    assert max(exchange.rows for exchange in exchanges) < SIZE * SIZE


def test_grouped_fan_out_emits_each_pair_once_and_keeps_each_group_in_one_cell(
    either_spark,
):
    left = [(i % 2, i % 3 or None, i % 11) for i in range(60)]
    right = [(i % 2, i % 5 or None, i % 7 or None) for i in range(60)]
    dfs = create_df(either_spark, left, "g int, k int, a int"), create_df(
        either_spark, right, "g int, k int, b int"
    )
    result = joins.fan_out(*dfs, ["g", "k"], joins.JoinGrouping(["a"], ["b"])).toArrow()
    expected = {
        (g, k, a, b)
        for g, k, a in left
        for *join_key, b in right
        if k and join_key == [g, k]
    }
    assert rows(result, "g", "k", "a", "b") == expected
    assert len(to_multiset(result, joins.CELL, "g", "a", "b")) == len(
        to_multiset(result, "g", "a", "b")
    )


def test_plan_access_impact_does_not_shuffle_principal_target_pairs(run):
    desired = [
        make_grant_set(
            "desired", ["CREATE_TABLE"], address=db, database_id=db, role_id="a-id"
        )
        for db in DATABASES
    ]
    result, exchanges = run(access.plan_access_impact, grant_sets=desired)
    assert to_multiset(result, "privilege", "impact") == {
        ("CREATE_TABLE", "gained"): SIZE * SIZE
    }
    assert max(exchange.rows for exchange in exchanges) < SIZE * SIZE


@pytest.fixture
def small_tasks(session, monkeypatch):
    session.conf.set(skew.ROWS_PER_TASK_SETTING, "20")
    monkeypatch.setattr(joins, "DEFAULT_ROWS_PER_TASK", 20)
    return 20


def test_duplicate_roles_scales_partitions_with_grant_count(run, small_tasks):
    result, exchanges = run(roles.duplicate_roles, catalog_roles=[role("b"), role("c")])
    assert to_multiset(result, "group_role_id", "group_size", "grant_count") == {
        ("b-id", 2, 120): 2
    }
    assert (
        max(
            exchange.rows / exchange.partitions
            for exchange in exchanges
            if "privilege" in exchange.types
        )
        <= small_tasks
    )


def test_recommendation_scoring_does_not_shuffle_string_ids(run):
    result, exchanges = run(
        learning.recommend_memberships,
        catalog_roles=[role("a", [], PEOPLE), role("b", [], PEOPLE[1:])],
    )
    assert rows(result, "member_id", "role_id", "score") == {
        ("p0", "b-id", round(39 / 42, 6))
    }
    scoring_exchanges = [
        exchange for exchange in exchanges if "evidence" in exchange.types
    ]
    assert scoring_exchanges and not any(
        "string" in exchange.types.values() for exchange in scoring_exchanges
    )


def test_unusual_grants_shuffles_grant_rows_only_for_grouping_and_ranking(run):
    result, exchanges = run(learning.unusual_grants)
    assert rows(result, "place") == {(i + 1,) for i in range(len(GRANTS))}
    assert result["database_name"] == result["database_id"]
    assert sum(exchange.rows >= len(GRANTS) for exchange in exchanges) == 2


def test_offboarding_scales_partitions_with_grant_count(run, small_tasks):
    catalog_roles = [
        role("a", members=["ann"]),
        role("b", members=["ann"]),
        role("r", members=["ann", "bo"]),
    ]
    shared_grant = grant("LIST_TABLES", database_id="d0")
    result, exchanges = run(
        access.offboarding_impact,
        catalog_roles=catalog_roles,
        role_grants=[*GRANTS, shared_grant],
    )
    assert rows(result, "member_id", "sole_permissions") == {("ann", 119)}
    assert (
        max(
            exchange.rows / exchange.partitions
            for exchange in exchanges
            if "privilege" in exchange.types
        )
        <= small_tasks
    )


def test_database_access_review_does_not_shuffle_principal_database_pairs(run):
    result, exchanges = run(access.database_access_review)
    assert to_multiset(result, "readers", "writers", "droppers") == {
        (SIZE, SIZE, 0): SIZE
    }
    assert max(exchange.rows for exchange in exchanges) < SIZE * SIZE


def test_unmanaged_objects_are_not_joined_back_to_trials_or_privileges(run):
    result, exchanges = run(handover.declare_unmanaged_objects)
    assert (
        to_multiset(result, "kind", "status")["database_grants", "importable"]
        == 3 * SIZE
    )
    assert not any(
        exchange.rows and {"trial", "privileges"} & set(exchange.types)
        for exchange in exchanges
    )


def test_access_quantiles_scales_partitions_with_grant_count(run, small_tasks):
    result, exchanges = run(access.approx_access_quantiles)
    assert to_multiset(result, "principals", "permissions") == {(SIZE, 120): 6}
    assert (
        max(
            exchange.rows / exchange.partitions
            for exchange in exchanges
            if "privilege" in exchange.types
        )
        <= small_tasks
    )


def test_ranking_principals_does_not_shuffle_principal_target_pairs(run):
    result, exchanges = run(access.top_privileged_principals)
    assert to_multiset(result, "permissions") == {(120,): 10}
    assert max(exchange.rows for exchange in exchanges) < SIZE * SIZE


def test_skewed_role_does_not_reshuffle_grants_of_other_roles(session, run):
    session.conf.set(skew.ROWS_PER_TASK_SETTING, "5000")
    skewed_grants = [
        grant("LIST_TABLES", role_id="wide-id", database_id=f"d{i}")
        for i in range(3000)
    ]
    other_grants = [
        grant(name, with_grant=True, database_id="d0")
        for name in ("LIST_TABLES", "CREATE_TABLE")
    ]
    result, exchanges = run(
        access.top_privileged_principals,
        catalog_roles=[
            *DENSE_CATALOG["catalog_roles"],
            role("wide", members=["ann", "bo"]),
            role("r", members=["bo"]),
        ],
        role_grants=[*GRANTS, *skewed_grants, *other_grants],
    )
    assert to_multiset(result, "permissions", "grantable") == {
        (3001, 2): 1,
        (3000, 0): 1,
        (120, 0): 8,
    }
    assert (
        sum(
            exchange.rows
            for exchange in exchanges
            if {"role_id", "bits"} <= set(exchange.types)
        )
        < SIZE
    )


def test_cycle_does_not_reshuffle_grants_or_members_of_other_roles(run):
    result, exchanges = run(
        access.top_privileged_principals,
        catalog_roles=[
            *DENSE_CATALOG["catalog_roles"],
            role("q", ["r"], ["p7"]),
            role("r", ["q"], ["p8", "p8"]),
        ],
        role_grants=[*GRANTS, grant("CREATE_TABLE", with_grant=True)],
    )
    assert to_multiset(result, "permissions", "grantable") == {(121, 1): 2, (120, 0): 8}
    for column in ("bits", "principal_id"):
        assert (
            sum(
                exchange.rows
                for exchange in exchanges
                if {"role_id", column} <= set(exchange.types)
            )
            < SIZE
        )


def test_roles_inherited_through_multiple_paths_are_shuffled_once(run):
    ancestors = [role(name, list("abc")) for name in DATABASES]
    result, exchanges = run(
        access.top_privileged_principals,
        catalog_roles=[*DENSE_CATALOG["catalog_roles"], *ancestors],
        role_grants=[
            grant("LIST_TABLES", role_id=f"{name}-id", database_id=name)
            for name in DATABASES
        ],
    )
    assert to_multiset(result, "permissions") == {(SIZE,): 10}
    assert sum(exchange.rows >= SIZE * SIZE for exchange in exchanges) == 1


def test_large_shuffle_count_is_independent_of_cycle_length(run):
    def count_large_shuffles(size):
        cycle_roles = [role(f"r{i}", [f"r{(i + 1) % size}"]) for i in range(size)]
        result, exchanges = run(
            roles.role_cycles,
            catalog_roles=[*cycle_roles, *(role(name, DATABASES) for name in PEOPLE)],
        )
        assert to_multiset(result, "cycle_name", "cycle_size") == {("r0", size): size}
        shuffle_count = sum(exchange.rows >= SIZE * SIZE for exchange in exchanges)
        exchanges.clear()
        return shuffle_count

    assert count_large_shuffles(SIZE) == count_large_shuffles(2)


def test_role_mining_shuffles_inherited_grants_once(run):
    child_roles = [role(person, members=[person]) for person in PEOPLE]
    result, exchanges = run(
        learning.mine_roles,
        catalog_roles=[*(role(name, PEOPLE) for name in "abc"), *child_roles],
    )
    assert to_multiset(result, "record") == {("assignment",): SIZE, ("grant",): 120}
    assert sum(exchange.rows >= SIZE * SIZE for exchange in exchanges) == 1


def test_effective_access_does_not_shuffle_principal_target_pairs(run):
    result, exchanges = run(access.effective_access)
    assert len(rows(result)) == SIZE * SIZE * len(PRIVILEGES)
    assert max(exchange.rows for exchange in exchanges) < SIZE * SIZE


def test_deleting_role_does_not_shuffle_grants_of_other_roles(run):
    result, exchanges = run(
        reconcile.reconcile_catalog,
        catalog_roles=[role(name) for name in "abcr"],
        declared_objects=[
            make_declared_object("recorded", "role", "old", name="r", object_id="r-id")
        ],
    )
    assert rows(result, "kind", "action", "changes") == {("role", "delete", 1)}
    assert max(exchange.rows for exchange in exchanges) < SIZE


def test_emails_are_shuffled_only_for_matching_signatures(run):
    usernames = [f"{i * 2654435761 % 16**8:08x}" for i in range(1, SIZE + 1)]
    desired = [make_membership_set("desired", "a", members=[usernames[0][1:]])]
    result, exchanges = run(
        checks.suggest_member_emails,
        org_members=directory(*usernames),
        membership_sets=desired,
    )
    assert rows(result, "suggestion", "distance") == {(f"{usernames[0]}@x", 1)}
    assert (
        max(
            exchange.rows
            for exchange in exchanges
            if "string" in exchange.types.values()
        )
        < 3 * SIZE
    )


def test_deleted_roles_and_databases_do_not_reshuffle_all_grants(run):
    not_found_responses = [
        make_response(1, "role", None, target="a", status=404),
        make_response(2, "database", None, target="d0", status=404),
    ]
    result, exchanges = run(ingest.advance_catalog, api_responses=not_found_responses)
    assert ("role_grants", 234, 126) in rows(result, "table_name", "kept", "removed")
    assert (
        sum(
            exchange.rows > len(GRANTS) / 2
            for exchange in exchanges
            if "privilege" in exchange.types
        )
        <= 1
    )
