"""Score how anomalous each grant is for its role and the role's peer group.

A role's peers are the roles, in any organization, with the same `habits`: the privileges that they hold
on at least half of their targets in a scope. Two probabilities are estimated for each grant: that the
role has this privilege on this target, and that it also has the grant option. Both come from the role's
other targets, smoothed toward the peer rate when those are few. The score is the surprisal in bits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantscope.catalog.grants import observed_grants
from grantscope.functions.columns import joined, grant_scope
from grantscope.functions.text import name_suffix
from grantscope.model import GRANT_KEY, GRANT_TARGET, ORG, PERMISSION, ROLE_ID
from grantscope.operators.joins import (
    CELL,
    colocate_by_key,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import add_row_positions
from grantscope.session import materialize

# Smoothing pseudo-count: the peer rate has the same weight as this many of the role's own targets.
_PEER_WEIGHT = 4

# Grants on production databases and entire warehouses are scored as if they were half as likely.
_PRODUCTION_SUFFIX = "prod"
_PRODUCTION_BITS = 1.0

_ROLE_SCOPE_KEY = (*ROLE_ID, "scope")
_PEER_GROUP_KEY = ("scope", "habits")


def _group_grants_by_key(role_grants: DataFrame, databases: DataFrame) -> DataFrame:
    """Collect `grants` per role and target, and add `database_name`. Both tables are co-located in one shuffle."""
    database_names = databases.select(*GRANT_TARGET, "database_name")
    colocated = colocate_by_key(
        union_by_name(observed_grants(role_grants), database_names), [ORG], GRANT_TARGET
    )
    group_cols = [CELL, *GRANT_KEY, "database_name"]
    grants = colocated.groupBy(*group_cols, "privilege").agg(
        F.max("with_grant").alias("with_grant")
    )
    grant_list = F.expr(
        "collect_list(struct(privilege, with_grant)) FILTER (WHERE with_grant IS NOT NULL) AS grants"
    )
    database_name = F.max("database_name").over(Window.partitionBy(CELL, *GRANT_TARGET))
    grants_by_key = (
        grants.groupBy(*group_cols)
        .agg(grant_list)
        .withColumn("database_name", database_name)
        .filter("size(grants) > 0")
    )
    return grants_by_key.drop(CELL).sortWithinPartitions("role_id")


def _privilege_usage(grants_by_key: DataFrame) -> DataFrame:
    """Aggregate the number of `targets`, the `habits` and a `usage` array per role and scope.

    `usage` has one entry per privilege, counting the targets where it is granted (`used`) and where it
    has the grant option (`optioned`).
    """
    grants = grants_by_key.selectExpr(
        *_ROLE_SCOPE_KEY, "posexplode(grants) AS (index, grant)"
    )
    usage = grants.groupBy(
        *_ROLE_SCOPE_KEY, F.col("grant.privilege").alias("privilege")
    ).agg(
        F.count("*").alias("used"),
        F.count_if("grant.with_grant").alias("optioned"),
        F.expr("count_if(index = 0) AS first_on"),
    )
    return (
        usage.groupBy(*_ROLE_SCOPE_KEY)
        .agg(
            F.sum("first_on").alias("targets"),
            F.collect_list(F.struct("privilege", "used", "optioned")).alias("usage"),
        )
        .withColumn(
            "habits",
            joined(
                F.expr(
                    "sort_array(filter(usage, entry -> 2 * entry.used >= targets).privilege)"
                )
            ),
        )
    )


def _surprisal(hits_col: str, trials_col: str) -> Column:
    """Return the leave-one-out surprisal of a hit in bits, given the role's other trials and those of its peers."""
    peer_rate = f"(peer_{hits_col} - {hits_col} + 0.5D) / (peer_{trials_col} - {trials_col} + 1)"
    return -F.log2(
        F.expr(
            f"({hits_col} - 1 + {_PEER_WEIGHT} * {peer_rate}) / ({trials_col} - 1 + {_PEER_WEIGHT})"
        )
    )


def score_grants(
    roles: DataFrame, role_grants: DataFrame, databases: DataFrame
) -> DataFrame:
    """Return every permission of every catalog role with its anomaly `score`, main `reason` and the role's `habits`.

    A role's grants on one target are joined as a single row. Array sizes are bounded by the number of distinct privileges.
    """
    grants_by_key = materialize(
        _group_grants_by_key(role_grants, databases)
    ).withColumn("scope", grant_scope())
    role_usage = materialize(
        null_safe_join(
            materialize(_privilege_usage(grants_by_key)),
            roles.select(*ROLE_ID),
            ROLE_ID,
            "left_semi",
        )
    )
    usage = role_usage.selectExpr("*", "inline(usage)").drop("usage")

    peer_groups = role_usage.groupBy(*_PEER_GROUP_KEY)
    peer_usage = usage.groupBy(*_PEER_GROUP_KEY, "privilege")
    peer_usage = peer_usage.agg(
        F.sum("used").alias("peer_used"), F.sum("optioned").alias("peer_optioned")
    )
    peer_stats = peer_usage.join(
        peer_groups.agg(F.sum("targets").alias("peer_targets")), list(_PEER_GROUP_KEY)
    )
    surprisals = null_safe_join(
        usage.hint("merge"), peer_stats, [*_PEER_GROUP_KEY, "privilege"]
    ).select(
        *_ROLE_SCOPE_KEY,
        "privilege",
        "habits",
        _surprisal("used", "targets").alias("privilege_bits"),
        _surprisal("optioned", "used").alias("option_bits"),
    )
    surprisal_list = F.collect_list(
        F.struct("privilege", "privilege_bits", "option_bits")
    ).alias("surprises")
    surprisals = surprisals.groupBy(*_ROLE_SCOPE_KEY, "habits").agg(surprisal_list)
    surprisals = null_safe_join(
        surprisals.hint("merge"), roles.select(*ROLE_ID, "role_name"), ROLE_ID
    )

    scored = null_safe_join(
        grants_by_key.hint("merge"), surprisals, _ROLE_SCOPE_KEY
    ).selectExpr("*", "inline(grants)")
    scored = scored.selectExpr(
        "*",
        "get(filter(surprises, entry -> entry.privilege <=> privilege), 0) AS surprise",
    )
    scored = scored.selectExpr("*", "surprise.privilege_bits", "surprise.option_bits")
    scored = scored.withColumn("option_bits", F.expr("if(with_grant, option_bits, 0)"))
    in_production = F.isnull("database_id") | name_suffix("database_name").eqNullSafe(
        _PRODUCTION_SUFFIX
    )
    score = (
        F.col("privilege_bits")
        + F.col("option_bits")
        + F.when(in_production, _PRODUCTION_BITS).otherwise(0.0)
    )
    return scored.select(
        *ROLE_ID,
        "role_name",
        *PERMISSION,
        "with_grant",
        "database_name",
        score.alias("score"),
        F.expr(
            "if(option_bits > privilege_bits, 'unusual_grant_option', 'unusual_privilege')"
        ).alias("reason"),
        "habits",
    )


def review_queue(scored: DataFrame) -> DataFrame:
    """Rank all scored grants within their organization by descending score, adding the rank as `place`."""
    order_cols = ["plausibility", "role_id", *PERMISSION]
    ranked = add_row_positions(
        materialize(scored).withColumn("plausibility", -F.col("score")),
        [ORG],
        order_cols,
    )
    return ranked.select(ORG, F.col("position").alias("place"), *scored.columns[1:])
