"""Evaluate models on held-out data and check that mined roles preserve effective access exactly."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from grantscope.jobs import learning, sql
from grantscope.learning import drift, recommend
from grantscope.learning.clusters import PROFILE_PRIVILEGES
from grantscope.learning.recommend import recommend_roles
from grantscope.sources.tables import Tables
from grantscope.sources.versions import VersionedOutput
from tests.support.results import to_multiset, create_df, query_duckdb, rows
from tests.support.tables import grant, make_grant_set, read_table, role


def check_recommendation_recall(spark, folder) -> float:
    """Validate the structure of the recommendations and return their recall on held-out memberships."""
    member_roles = defaultdict(set)
    org_roles = defaultdict(set)
    recommendations = defaultdict(list)
    entries = query_duckdb(folder, sql.load_sql("member_entries"))
    for organization_id, member_id, role_id in to_multiset(
        entries, "organization_id", "member_id", "role_id"
    ):
        if member_id is not None:
            member_roles[organization_id, member_id].add(role_id)
    for row in read_table(folder, "catalog_roles"):
        org_roles[row["organization_id"]].add(row["role_id"])
    held_out = {
        key: sorted(ids)[sum(map(ord, key[1])) % len(ids)]
        for key, ids in member_roles.items()
        if len(ids) >= 3
    }
    for organization_id, member_id, *rec in sorted(
        rows(learning.recommend_memberships(spark, folder))
    ):
        recommendations[organization_id, member_id].append(rec)

    assert set(recommendations) <= set(member_roles)
    for key, ids in member_roles.items():
        eligible, recs = (
            org_roles[key[0]] - (ids - {held_out.get(key)}),
            recommendations[key],
        )
        assert [rec[0] for rec in recs] == list(range(1, min(5, len(eligible)) + 1))
        assert len({rec[1] for rec in recs} & eligible) == len(recs)
        assert [rec[2] for rec in recs] == sorted(
            (rec[2] for rec in recs), reverse=True
        )
        assert all(rec[3] == (rec[1] == held_out.get(key)) for rec in recs)
    return sum(rec[3] for recs in recommendations.values() for rec in recs) / len(
        held_out
    )


def test_recommendations_recover_most_held_out_memberships(spark, medium_catalog):
    assert check_recommendation_recall(spark, medium_catalog) >= 0.7


def test_recommendations_are_valid_on_edge_case_catalog(splitting_spark, tangle):
    check_recommendation_recall(splitting_spark, tangle)


def test_recommends_remaining_roles_to_member_of_nearly_all_roles(spark, catalog):
    roles = [
        role(f"r{i}", members=["é\U0001f600"] if i < 40 else []) for i in range(42)
    ]
    assert (
        check_recommendation_recall(
            spark, catalog(catalog_roles=[*roles, role("solo", members=["ann"])])
        )
        == 1
    )


def test_scoring_includes_weakest_co_occurrence_of_members_most_common_role(spark):
    niche_roles = [f"own{i}" for i in range(25)]
    memberships = [
        (member, role)
        for member in ("ann", "twin")
        for role in (*niche_roles, "common")
    ]
    memberships += [
        ("bob", "common"),
        ("bob", "rare"),
        *((f"other{i}", "popular") for i in range(9)),
    ]
    memberships_df = create_memberships_df(spark, memberships)
    recommendations_df = recommend_roles(
        memberships_df.drop("member_id").distinct(), memberships_df, 1
    )
    assert rows(recommendations_df.filter("member_id = 'ann'"), "role_id", "score") == {
        ("rare", 0.2)
    }


def create_memberships_df(spark, memberships):
    return create_df(spark, memberships, "member_id string, role_id string").selectExpr(
        "'org' AS organization_id", "*"
    )


def test_early_stopping_matches_exhaustive_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommend, "_DEEPENING", 3)
    rng = Random(1)
    roles = [f"r{i}" for i in range(15)]
    member_roles = {f"p{i}": rng.sample(roles, rng.randint(1, 6)) for i in range(60)}
    role_members = {
        role: {member for member in member_roles if role in member_roles[member]}
        for role in roles
    }
    memberships_df = create_memberships_df(
        spark,
        [(member, role) for member in member_roles for role in member_roles[member]],
    )
    recommendations = rows(
        recommend_roles(memberships_df.drop("member_id").distinct(), memberships_df, 2)
    )
    assert len(recommendations) == 2 * len(member_roles)
    for _, member, rank, role_id, score in recommendations:
        scores = {
            role: sum(
                len(role_members[seed] & role_members[role])
                / (len(role_members[seed]) + 2)
                for seed in member_roles[member]
            )
            for role in set(roles) - set(member_roles[member])
        }
        assert [score] * 2 == pytest.approx(
            [scores[role_id], sorted(scores.values())[-rank]], abs=1e-5
        )


def test_candidate_count_grows_linearly_when_all_members_share_a_role(
    spark, monkeypatch
):
    original_fan_out = recommend.fan_out
    candidate_counts = Counter()

    def counting_fan_out(*args):
        joined_df = original_fan_out(*args)
        candidate_counts[size] += joined_df.count()
        return joined_df

    monkeypatch.setattr(recommend, "fan_out", counting_fan_out)
    for size in (500, 2000):
        memberships = [
            (f"p{i}", f"role-{suffix}")
            for i in range(size)
            for suffix in ("everyone", i // 2)
        ]
        memberships_df = create_memberships_df(spark, memberships)
        assert (
            recommend_roles(
                memberships_df.drop("member_id").distinct(), memberships_df, 5
            ).count()
            == 5 * size
        )
    assert candidate_counts[2000] <= 4 * candidate_counts[500] <= 100 * 2000


def test_drift_risk_meets_auc_threshold_and_is_calibrated(spark, medium_catalog):
    predictions = learning.predict_grant_drift(spark, medium_catalog).toArrow()
    columns = ("organization_id", "address", "drifted")
    assert rows(predictions, *columns) == rows(
        query_duckdb(medium_catalog, sql.load_sql("refresh_grant_sets")), *columns
    )
    risk = predictions["risk"].to_numpy()
    drifted = predictions["drifted"].to_numpy()
    roc_auc = (1 + np.sign(risk[drifted, None] - risk[~drifted]).mean()) / 2
    assert roc_auc >= 0.7
    assert risk.mean() == pytest.approx(drifted.mean(), abs=0.01)


def test_drift_risk_has_no_label_leakage(spark, tangle):
    tables = Tables(spark, tangle)
    labelled_df = drift.labelled_grants(
        tables.grant_sets, tables.role_grants, tables.catalog_databases
    )
    organization_id, address = min(
        rows(labelled_df.select("organization_id", "address"))
    )
    is_selected = (F.col("organization_id") == organization_id) & (
        F.col("address") == address
    )
    flipped_df = labelled_df.withColumn("drifted", F.col("drifted") != is_selected)
    before, after = (
        drift.predict_drift_risk(df, folds=2).filter(is_selected).first()
        for df in (labelled_df, flipped_df)
    )
    assert before.drifted != after.drifted
    assert before.risk == pytest.approx(after.risk, abs=1e-6)


def test_drift_risk_defaults_to_one_half_for_single_grant(spark, catalog):
    folder = catalog(grant_sets=[make_grant_set("recorded", ["LIST_TABLES"])])
    assert rows(learning.predict_grant_drift(spark, folder), "drifted", "risk") == {
        (True, 0.5)
    }


def check_unexplained_variance(spark, folder) -> tuple[float, int]:
    """Validate centroid distances and return the fraction of unexplained variance and the number of clusters."""
    role_privileges = defaultdict(lambda: defaultdict(set))
    grants_sql = "FROM role_grants SEMI JOIN catalog_roles USING (organization_id, role_id) WHERE database_id IS NOT NULL"
    for role_id, database_id, privilege in to_multiset(
        query_duckdb(folder, grants_sql), "role_id", "database_id", "privilege"
    ):
        role_privileges[role_id][database_id].add(privilege)
    result = learning.cluster_roles(spark, folder).toArrow()
    assert dict(rows(result, "role_id", "database_count")) == {
        key: len(value) for key, value in role_privileges.items()
    }

    role_ids = result["role_id"].to_pylist()
    matrices = (
        [
            [name in granted for name in PROFILE_PRIVILEGES]
            for granted in role_privileges[key].values()
        ]
        for key in role_ids
    )
    profiles = np.array([np.mean(matrix, axis=0) for matrix in matrices])
    clusters = result["cluster_id"].to_numpy()
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in clusters]
    )
    assert result["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1), abs=1e-9
    )
    assert len(np.unique(np.column_stack([profiles, clusters]), axis=0)) == len(
        np.unique(profiles, axis=0)
    )
    return ((profiles - centroids) ** 2).sum() / max(
        profiles.var(axis=0).sum() * len(profiles), 1e-9
    ), len(set(clusters))


def test_five_clusters_explain_most_of_the_variance(spark, medium_catalog):
    unexplained_variance, num_clusters = check_unexplained_variance(
        spark, medium_catalog
    )
    assert unexplained_variance <= 0.3 and num_clusters == 5


def test_clusters_are_valid_on_edge_case_catalog(spark, tangle):
    check_unexplained_variance(spark, tangle)


def test_clustering_handles_fewer_profiles_than_clusters(spark, catalog):
    grants = [grant("LIST_TABLES"), grant("LIST_TABLES", role_id="s-id")]
    assert check_unexplained_variance(
        spark, catalog(catalog_roles=[role("r"), role("s")], role_grants=grants)
    ) == (0, 1)


@pytest.mark.parametrize("data", ["tangle", "small_catalog"])
def test_role_mining_reduces_role_count_and_preserves_access(
    request, spark, target, data
):
    folder = request.getfixturevalue(data)
    proposal = rows(learning.mine_roles(spark, folder, target))
    role_grants = defaultdict(list)
    proposed_access = Counter()
    for (
        organization_id,
        record_type,
        role_id,
        _,
        _,
        *permission,
        with_grant,
    ) in proposal:
        if record_type == "grant":
            role_grants[organization_id, role_id].append((permission, with_grant))
    for organization_id, record_type, role_id, kind, principal, *_ in proposal:
        if record_type == "assignment":
            for permission, with_grant in role_grants[organization_id, role_id]:
                proposed_access[
                    organization_id, kind, principal, *permission
                ] |= with_grant
    current_access = rows(query_duckdb(folder, sql.load_sql("effective_access")))
    assert {
        (*key, bool(flag)) for key, flag in proposed_access.items()
    } == current_access
    for _, old_roles, new_roles, old_assignments, new_assignments in rows(
        VersionedOutput(spark, target).read("savings")
    ):
        assert new_roles < old_roles and new_assignments < old_assignments


def test_injected_anomalies_rank_highest(spark, catalog):
    def make_grants_on_all_databases(name, privilege, with_grant=False):
        return [
            grant(privilege, with_grant, role_id=f"{name}-id", database_id=f"d{i}")
            for i in range(8)
        ]

    readers = [f"reader{i}" for i in range(6)]
    owners = ["owner0", "owner1"]
    grants = [
        row
        for name in readers
        for row in make_grants_on_all_databases(name, "FUTURE_SELECT")
    ]
    grants += [
        row
        for name in owners
        for row in make_grants_on_all_databases(name, "MODIFY_DATABASE", True)
    ]
    grants += [
        grant("MODIFY_DATABASE", role_id="reader0-id", database_id="d0"),
        grant("MODIFY_DATABASE", role_id="reader1-id", database_id="d1"),
        grant("FUTURE_SELECT", True, role_id="reader2-id", database_id="d2"),
        grant("FUTURE_DROP_TABLE", role_id="deleted-id"),
    ]
    folder = catalog(
        catalog_roles=[role(name) for name in readers + owners],
        role_grants=grants * 2,
        catalog_databases=[
            {"database_id": "d1", "warehouse_id": "w", "database_name": "sales_prod"}
        ],
    )
    top_anomalies = sorted(
        rows(learning.unusual_grants(spark, folder), "place", "role_name", "reason")
    )[:3]
    role_names = [name for _, name, _ in top_anomalies]
    assert {row[1:] for row in top_anomalies} == {
        ("reader0", "unusual_privilege"),
        ("reader1", "unusual_privilege"),
        ("reader2", "unusual_grant_option"),
    }
    assert role_names.index("reader1") < role_names.index("reader0")


def test_all_grants_are_ranked_by_descending_score(either_spark, catalog):
    grants = [
        grant(f"P{i % 7}", i % 9 == 0, database_id=f"d{i // 3}") for i in range(90)
    ]
    ranked_df = learning.unusual_grants(
        either_spark, catalog(catalog_roles=[role("r")], role_grants=grants)
    )
    ranks, scores = zip(*sorted(rows(ranked_df, "place", "score")), strict=True)
    assert ranks == tuple(range(1, 91))
    assert list(scores) == sorted(scores, reverse=True)


@pytest.mark.parametrize(
    "job",
    [
        learning.cluster_roles,
        learning.predict_grant_drift,
        learning.recommend_memberships,
    ],
)
def test_empty_input_returns_empty_result(spark, catalog, job):
    assert job(spark, catalog()).isEmpty()
