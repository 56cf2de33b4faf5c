"""Tests for the Spark physical plan properties that scalability depends on."""

import re

import pytest

from grantscope.audit import policies
from grantscope.catalog.grants import observed_grants
from grantscope.jobs import access, ingest, inputs, inventory, reconcile, roles
from grantscope.model import GRANT
from grantscope.operators.changes import apply_changes, compute_diff
from grantscope.operators.joins import semi_join, flag_matches
from grantscope.sources.responses import classify, compact_responses
from grantscope.sources.tables import Tables
from tests.support.results import (
    to_multiset,
    get_physical_plan,
    rows,
    count_shuffled_rows,
    count_spark_jobs,
)
from tests.support.tables import grant, make_grant_set


@pytest.fixture
def tables(spark, small_catalog):
    return Tables(spark, small_catalog)


def test_compute_diff_and_apply_changes_each_shuffle_once(spark):
    df = spark.range(10).selectExpr("id DIV 2 AS key", "2 AS phase")
    for result_df in (compute_diff(df, df, ["key"]), apply_changes(df, df, ["key"])):
        assert get_physical_plan(result_df).count("Exchange") == 1


def test_grant_plan_scans_grants_once_and_pushes_down_scope_filter(tables):
    plan = get_physical_plan(
        inputs.grant_plan(tables, "warehouse").changes, "formatted"
    )
    assert re.findall(r"role_grants.parquet\]\nPushedFilters: (.*)", plan) == [
        "[IsNull(database_id)]"
    ]


@pytest.mark.parametrize(
    ("scope", "database_id"), [("database", "d"), ("warehouse", None)]
)
def test_grants_with_undeclared_keys_are_filtered_before_shuffle(
    spark, catalog, scope, database_id
):
    undeclared_grants = [
        grant("LIST_TABLES", database_id=database_id, role_id=f"other{i}")
        for i in range(20_000)
    ]
    folder = catalog(
        role_grants=[
            *undeclared_grants,
            grant("FUTURE_UPDATE", database_id=database_id),
        ],
        grant_sets=[
            make_grant_set(side, ["FUTURE_SELECT"], scope=scope)
            for side in ("desired", "recorded")
        ],
    )
    changes_df = inputs.grant_plan(Tables(spark, folder), scope).changes
    assert 0 < count_shuffled_rows(changes_df) < 100
    assert rows(changes_df, "privilege", "action") == {
        ("FUTURE_UPDATE", "remove"),
        ("FUTURE_SELECT", "add"),
    }


def test_next_grants_scans_once_and_shuffles_fewer_rows_than_apply_changes(tables):
    direct_df = inputs.next_grants(tables)
    baseline_df = apply_changes(
        observed_grants(tables.role_grants), inputs.grant_changes(tables), GRANT
    ).drop("added")
    assert get_physical_plan(direct_df, "formatted").count("/role_grants.parquet") == 1
    assert count_shuffled_rows(direct_df) < 0.7 * count_shuffled_rows(baseline_df)
    assert to_multiset(direct_df) == to_multiset(baseline_df)


@pytest.mark.parametrize(
    ("job", "most"), [(roles.role_closure, 30), (access.effective_access, 73)]
)
def test_hierarchy_traversal_stays_within_spark_job_limit(
    spark, sample_data, job, most
):
    assert (
        count_spark_jobs(
            spark,
            lambda: job(spark, sample_data / "sf0.1").write.save(
                format="noop", mode="append"
            ),
        )
        <= most
    )


@pytest.mark.parametrize(
    ("job", "table", "most"),
    [
        (ingest.ingest_catalog_export, "api_responses", 1),
        (reconcile.reconcile_database_grants, "grant_sets", 3),
    ],
)
def test_job_stays_within_scan_limit_for_largest_table(
    spark, small_catalog, monkeypatch, job, table, most
):
    df_class = type(spark.range(0))
    materialized_dfs = []
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: materialized_dfs.append(df) or original_checkpoint(df),
    )
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: materialized_dfs.append(df) or original_write(df)),
    )
    job(spark, small_catalog)
    assert (
        1
        <= sum(
            get_physical_plan(df.select("*"), "formatted").count(f"/{table}.parquet")
            for df in materialized_dfs
        )
        <= most
    )


def test_lookups_push_down_filters_and_prune_nested_columns(spark, tables):
    plan = get_physical_plan(inventory.resolve_roles(spark, tables), "formatted")
    assert "EqualTo(kind,role)" in plan
    assert "role_members" not in plan


def test_policy_audits_avoid_shuffle_and_parse_json_once(tables):
    for audit in (
        policies.policy_drift,
        policies.action_coverage,
        policies.trust_findings,
    ):
        plan = get_physical_plan(audit(tables.storage_profiles))
        assert "Exchange" not in plan
        assert plan.count("from_json") == 1


def test_response_compaction_parses_each_body_once(tables):
    assert (
        get_physical_plan(
            compact_responses(classify(tables.api_responses)).drop("body")
        ).count("from_json")
        == 1
    )


def test_per_key_limits_apply_before_shuffle(spark, tables):
    for result_df in (
        compact_responses(classify(tables.api_responses)),
        access.access_review_sample(spark, tables),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
            get_physical_plan(result_df),
        )


def test_aqe_skew_join_applies_when_other_side_is_aggregated(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20kb")
    facts_df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, NULL) AS key", "id"
    )
    keys_df = facts_df.select("key")
    for df in (
        semi_join(facts_df, keys_df, ["key"]),
        flag_matches(facts_df, keys_df, ["key"], "hit").groupBy("key", "hit").sum("id"),
    ):
        df.collect()
        assert "skew=true" in get_physical_plan(df)
