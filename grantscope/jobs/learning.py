"""Machine learning and role mining jobs. Their results are advisory and never modify the catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.jobs import inputs
from grantscope.jobs.publishing import Outputs, publish
from grantscope.learning import drift, mining, outliers, recommend
from grantscope.learning.clusters import (
    PROFILE_PRIVILEGES,
    cluster_profiles,
    role_profiles,
)
from grantscope.model import ORG, PERMISSION, PRINCIPAL
from grantscope.operators.joins import union_by_name
from grantscope.sources.tables import Source, Tables


def recommend_memberships(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Recommend `count` additional roles per user. `hidden` flags hits on memberships held out for evaluation."""
    return recommend.recommend_and_evaluate(
        Tables.of(spark, source).catalog_roles, count
    )


def predict_grant_drift(
    spark: SparkSession, source: Source, *, folds: int = 3
) -> DataFrame:
    """Estimate each recorded grant's risk of manual changes, so that the riskiest can be refreshed first."""
    tables = Tables.of(spark, source)
    labelled_grants = drift.labelled_grants(
        tables.grant_sets, tables.role_grants, tables.catalog_databases
    )
    return drift.predict_drift_risk(labelled_grants, folds)


def cluster_roles(
    spark: SparkSession,
    source: Source,
    *,
    clusters: int = 5,
    restarts: int = 3,
    seed: int = 0
) -> DataFrame:
    """Cluster the roles of all organizations by privilege profile, as a basis for role templates."""
    tables = Tables.of(spark, source)
    profiles = role_profiles(tables.catalog_roles, tables.role_grants)
    return cluster_profiles(profiles, clusters, restarts, seed).drop(
        *PROFILE_PRIVILEGES
    )


def unusual_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all grants within each organization by how anomalous they are for their role."""
    tables = Tables.of(spark, source)
    scored_grants = outliers.score_grants(
        tables.catalog_roles, tables.role_grants, tables.catalog_databases
    )
    return outliers.review_queue(scored_grants)


def mine_roles(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Propose fewer roles and assignments, without inheritance, that exactly preserve current effective access.

    Writes `grants`, `assignments` and per-organization `savings`. Returns the union of the first two,
    with the record type in the `record` column.
    """
    tables = Tables.of(spark, source, *inputs.ACCESS_INPUTS)

    def build_outputs() -> Outputs:
        proposal = mining.mine_roles(*inputs.access(tables))
        savings = mining.summarize_savings(
            proposal, tables.catalog_roles, tables.role_credentials
        )
        return {
            "grants": proposal.grants,
            "assignments": proposal.assignments,
            "savings": savings,
        }

    version = publish(tables, target, "mine_roles", build_outputs)
    records = union_by_name(
        version.read("assignments").withColumn("record", F.lit("assignment")),
        version.read("grants").withColumn("record", F.lit("grant")),
    )
    return records.select(
        ORG, "record", "role_id", *PRINCIPAL[1:], *PERMISSION, "with_grant"
    )
