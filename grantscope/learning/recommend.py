"""Recommend roles by co-occurrence (item-based collaborative filtering; Deshpande and Karypis, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.memberships import observed_memberships
from grantscope.model import ORG, ROLE_ID
from grantscope.operators.joins import (
    CELL,
    JoinGrouping,
    fan_out,
    semi_join,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import (
    add_row_positions,
    assign_ordered_ids,
    top_n_per_key,
)
from grantscope.session import materialize, materialize_with_counts, materialize_table

MEMBER_KEY = (ORG, "member_id")

# Added to a role's member count to damp similarities that are based on only one or two members.
_SHRINKAGE = 2
# Each iteration multiplies the scan depth of the neighbor lists by this factor.
_DEEPENING = 8


def mark_holdout(roles: DataFrame) -> DataFrame:
    """Return the distinct memberships, marking one as `hidden` for each member with three or more.

    The choice is derived from the member id alone, so every run and every model uses the same test set.
    """
    memberships = observed_memberships(roles).select(*MEMBER_KEY, "role_id")
    numbered = add_row_positions(memberships.distinct(), MEMBER_KEY, ["role_id"])
    code_point_sum = "aggregate(split(member_id, ''), 0L, (total, character) -> total + ascii(character))"
    return numbered.selectExpr(
        *MEMBER_KEY,
        "role_id",
        f"length >= 3 AND position - 1 = {code_point_sum} % length AS hidden",
    )


def recommend_roles(roles: DataFrame, memberships: DataFrame, count: int) -> DataFrame:
    """Return the top `count` new roles for each member in the distinct `memberships`, with `place` and `score`.

    Each role that a member holds is a seed role (the `clue` column). A candidate's score is the sum, over
    all seed roles, of the fraction of the seed's members who also hold the candidate. Roles with no
    co-occurrence are backfilled by popularity, with negative scores, so that every member gets `count`
    roles if the organization has that many.

    Candidates far outnumber memberships, so scoring uses integer surrogate keys, and only the top results
    are mapped back to their original ids.
    """
    role_ids = assign_ordered_ids(
        union_by_name(roles.select(*ROLE_ID), memberships), ROLE_ID, "role"
    ).hint("merge")
    org_ids = role_ids.groupBy(ORG).agg(F.min("role").alias("organization"))
    role_ids = materialize(null_safe_join(role_ids, org_ids, [ORG])).hint("merge")
    member_ids = assign_ordered_ids(memberships, MEMBER_KEY, "member").hint("merge")
    role_key_exprs = (f"organization AS {ORG}", "role AS role_id")
    indexed = null_safe_join(
        null_safe_join(memberships, role_ids, ROLE_ID), member_ids, MEMBER_KEY
    ).selectExpr(*role_key_exprs, "member AS member_id")
    top_roles = _rank_candidate_roles(
        role_ids.selectExpr(*role_key_exprs), materialize(indexed), count
    )
    top_roles = top_roles.selectExpr(
        "member_id AS member", "role_id AS role", "place", "score"
    )
    recommendations = null_safe_join(
        null_safe_join(top_roles, role_ids.select("role", "role_id"), ["role"]),
        member_ids,
        ["member"],
    )
    return recommendations.select(*MEMBER_KEY, "place", "role_id", "score")


def _rank_candidate_roles(
    roles: DataFrame, memberships: DataFrame, count: int
) -> DataFrame:
    popularity = (
        union_by_name(roles.select(*ROLE_ID), memberships)
        .groupBy(*ROLE_ID)
        .agg(F.count("member_id").alias("members"))
    )
    popularity = materialize(popularity)
    seed_roles = materialize(
        null_safe_join(memberships, popularity, ROLE_ID).withColumnRenamed(
            "role_id", "clue"
        )
    )

    cooccurrences = fan_out(
        memberships, seed_roles, MEMBER_KEY, JoinGrouping(["role_id"], ["clue"])
    ).filter("role_id != clue")
    cooccurrences = cooccurrences.groupBy(CELL, ORG, "clue", "members", "role_id")
    # Use decimals so that summed scores don't depend on row order.
    similarities = cooccurrences.agg(
        F.expr(
            f"cast(count(*) / (members + {_SHRINKAGE}) AS decimal(8, 6)) AS evidence"
        )
    )

    candidates = union_by_name(
        _top_roles_by_evidence(
            seed_roles.drop("members"),
            materialize(similarities.drop(CELL, "members")),
            count,
        ),
        _popular_roles(memberships, popularity, count),
        memberships.withColumn("held", F.lit(True)),
    )
    score = F.expr("coalesce(double(max(evidence)), -1 / (max(members) + 1))").alias(
        "score"
    )
    scored = (
        candidates.groupBy(*MEMBER_KEY, "role_id")
        .agg(score, F.max("held").alias("held"))
        .filter("held IS NULL")
    )
    return top_n_per_key(
        scored, MEMBER_KEY, [F.desc("score"), "role_id"], count
    ).select(*MEMBER_KEY, "place", "role_id", "score")


def _top_roles_by_evidence(
    seed_roles: DataFrame, similarities: DataFrame, count: int
) -> DataFrame:
    """Return each member's top `count` new roles by total `evidence`, or fewer if not enough have any.

    Uses the threshold algorithm (Fagin et al., 2003). Only the nearest neighbors of each seed role are
    candidates, and they are scored in full. The sum of the next entry of every neighbor list is an upper
    bound on the score of any unseen role. A member's lists are scanned deeper only while that bound could
    still change the result, so a role held by everyone doesn't cause a cross join of members and roles.
    """
    seed_key = [ORG, "clue"]
    neighbors = materialize_table(
        add_row_positions(
            similarities.selectExpr("*", "-evidence AS weakness"),
            seed_key,
            ["weakness", "role_id"],
        )
    )
    results, depth = [], count
    while True:
        depth *= _DEEPENING
        scanned = materialize(
            fan_out(
                seed_roles,
                neighbors.filter(f"position <= {depth + 1}").drop("weakness", "length"),
                seed_key,
            )
        )
        heads = scanned.filter(f"position <= {depth}")
        frontier = scanned.filter(f"position > {depth}")
        lookup_keys = fan_out(
            heads.select(*MEMBER_KEY, "role_id").distinct(),
            frontier.select(*MEMBER_KEY, "clue"),
            MEMBER_KEY,
        )
        tails = null_safe_join(
            lookup_keys, neighbors.filter(f"position > {depth}"), [*seed_key, "role_id"]
        )
        totals = union_by_name(
            heads,
            tails,
            seed_roles.selectExpr(*MEMBER_KEY, "clue AS role_id", "true AS held"),
        )
        totals = totals.groupBy(*MEMBER_KEY, "role_id").agg(
            F.expr("sum(evidence) AS evidence"), F.expr("max(held) held")
        )
        top_roles = materialize(
            top_n_per_key(
                totals.filter("held IS NULL"),
                MEMBER_KEY,
                [F.desc("evidence"), "role_id"],
                count,
            )
        )

        negated_cutoffs = top_roles.filter(f"place = {count}").selectExpr(
            *MEMBER_KEY, "-evidence AS evidence"
        )
        pending = (
            union_by_name(frontier, negated_cutoffs)
            .groupBy(*MEMBER_KEY)
            .agg(F.sum("evidence").alias("lead"))
            .filter("lead > 0")
        )
        pending, num_pending = materialize_with_counts(pending, "true")
        results.append(
            null_safe_join(top_roles, pending, MEMBER_KEY, "left_anti").select(
                *MEMBER_KEY, "role_id", "evidence"
            )
        )
        if not num_pending:
            return union_by_name(*results)
        seed_roles = materialize(semi_join(seed_roles, pending, MEMBER_KEY))


def _popular_roles(
    memberships: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return the organization's n + `count` most popular roles for a member with n roles, so that `count` are new."""
    ranked = add_row_positions(
        popularity.withColumn("rarity", -F.col("members")), [ORG], ["rarity", "role_id"]
    )
    positions = memberships.groupBy(*MEMBER_KEY).count()
    positions = positions.select(
        *MEMBER_KEY,
        F.explode(F.sequence(F.lit(1), F.col("count") + count)).alias("position"),
    )
    return null_safe_join(
        positions, ranked.select(*ROLE_ID, "members", "position"), [ORG, "position"]
    ).drop("position")


def recommend_and_evaluate(roles: DataFrame, count: int) -> DataFrame:
    """Recommend roles from the training memberships, and mark those that match a held-out one as `hidden`."""
    memberships = materialize(mark_holdout(roles))
    recommendations = recommend_roles(
        roles, memberships.filter("NOT hidden").drop("hidden"), count
    )
    return null_safe_join(
        recommendations, memberships.filter("hidden"), [*MEMBER_KEY, "role_id"], "left"
    ).fillna({"hidden": False})
