"""Operations on grants in exploded form (one row per privilege and flag) and set form (two privilege sets per key)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import flag, is_on_side, collect_set_where, map_lookup
from grantscope.model import (
    ADDRESS,
    DESIRED,
    GRANT,
    GRANT_KEY,
    GRANT_TARGET,
    INHERITED_PRIVILEGES,
    LEGACY,
    RECORDED,
    WAREHOUSE,
)
from grantscope.operators.joins import fan_out, semi_join, anti_join, flag_matches
from grantscope.operators.sets import explode_lists

# Maps each with_grant value to the array column that holds its privileges.
PRIVILEGE_LISTS = {False: "privileges", True: "privileges_with_grant"}


def observed_grants(role_grants: DataFrame) -> DataFrame:
    """Return the catalog's grants with null `with_grant` as false. Deduplication is left to the caller's grouping."""
    return role_grants.select(
        *GRANT_KEY, "privilege", flag("with_grant").alias("with_grant")
    )


def has_complete_key() -> Column:
    """Check whether a grant_sets row has all the ids that make up its key."""
    return F.expr(
        "isnotnull(warehouse_id) AND isnotnull(role_id) AND (scope = 'warehouse' OR isnotnull(database_id))"
    )


def normalize_grant_keys(grant_sets: DataFrame) -> DataFrame:
    """Set `database_id` to null on warehouse-scoped grant_sets rows."""
    return grant_sets.withColumn(
        "database_id", F.expr("if(scope = 'database', database_id, NULL)")
    )


def complete_grant_sets(grant_sets: DataFrame, *sides: str) -> DataFrame:
    """Return the grant_sets rows of the given sides that have a complete key."""
    return normalize_grant_keys(
        grant_sets.filter(is_on_side(*sides) & has_complete_key())
    )


def comparable_grant_sets(grant_sets: DataFrame) -> DataFrame:
    """Return the complete desired and recorded rows, excluding addresses where one side's key is unknown."""
    unresolved = grant_sets.filter(
        is_on_side(LEGACY) | (is_on_side(DESIRED) & ~has_complete_key())
    )
    return anti_join(
        complete_grant_sets(grant_sets, DESIRED, RECORDED), unresolved, ADDRESS
    )


def explode_grants(grant_sets: DataFrame) -> DataFrame:
    """Explode both privilege lists into `privilege` and `with_grant` rows, dropping nulls but keeping duplicates."""
    exploded = explode_lists(grant_sets, PRIVILEGE_LISTS, "with_grant", "privilege")
    return exploded.filter("privilege IS NOT NULL").drop(*PRIVILEGE_LISTS.values())


def collect_grants(grants: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each key into two sorted sets, bounded by the number of distinct privileges, plus any `extra_aggs`."""
    with_grant = flag("with_grant")
    return grants.groupBy(*GRANT_KEY).agg(
        *(
            collect_set_where(with_grant == value, "privilege").alias(name)
            for value, name in PRIVILEGE_LISTS.items()
        ),
        *extra_aggs
    )


def managed_grants(role_grants: DataFrame, grant_sets: DataFrame) -> DataFrame:
    """Return the distinct observed grants whose key is declared by a desired or recorded row."""
    return semi_join(
        observed_grants(role_grants),
        complete_grant_sets(grant_sets, DESIRED, RECORDED),
        GRANT_KEY,
    ).distinct()


def unmanaged_grants(role_grants: DataFrame, grant_sets: DataFrame) -> DataFrame:
    """Return distinct observed grants on undeclared keys; `target_managed` flags targets declared for another role."""
    declared = complete_grant_sets(grant_sets, DESIRED, RECORDED)
    undeclared = anti_join(observed_grants(role_grants), declared, GRANT_KEY).distinct()
    return flag_matches(undeclared, declared, GRANT_TARGET, "target_managed")


def expand_future_grants(role_grants: DataFrame, databases: DataFrame) -> DataFrame:
    """Expand inheritable warehouse-level grants to each of the given databases in that warehouse."""
    inherited_grants = (
        observed_grants(role_grants)
        .filter(
            F.isnull("database_id") & F.col("privilege").isin(*INHERITED_PRIVILEGES)
        )
        .withColumn("privilege", map_lookup("privilege", INHERITED_PRIVILEGES))
        .drop("database_id")
        .distinct()
    )
    return fan_out(inherited_grants, databases.select(*GRANT_TARGET), WAREHOUSE).select(
        *GRANT
    )
