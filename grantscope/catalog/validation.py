"""Row-level validation of the declared tables. No check compares rows, so only the findings are shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.grants import PRIVILEGE_LISTS
from grantscope.catalog.memberships import MEMBER_LISTS
from grantscope.findings import findings
from grantscope.functions.columns import grants_kind, kind_has_attribute, is_on_side
from grantscope.model import DESIRED, ENFORCED_PRIVILEGES, REQUIRED_ATTRIBUTES
from grantscope.operators.joins import union_by_name
from grantscope.operators.sets import explode_lists

Vocabulary = Mapping[str, Sequence[str]]

_REQUIRED_BY_KIND = {
    **REQUIRED_ATTRIBUTES,
    "database_grants": ("warehouse_id", "database_id", "role_id"),
    "warehouse_grants": ("warehouse_id", "role_id"),
    "membership": ("role_name", *MEMBER_LISTS.values()),
}


def missing_attributes(df: DataFrame, kind: Column | str | None = None) -> DataFrame:
    """Return a `missing_required` finding for each null required attribute. Empty strings and arrays are valid.

    Pass `kind` for tables that have no `kind` column.
    """
    if kind is not None:
        df = df.withColumn("kind", F.lit(kind))
    attributes = sorted(
        {name for names in _REQUIRED_BY_KIND.values() for name in names}.intersection(
            df.columns
        )
    )
    missing = F.array(
        *(
            F.when(kind_has_attribute(name, _REQUIRED_BY_KIND) & F.isnull(name), name)
            for name in attributes
        )
    )
    missing_df = df.withColumn("attribute", F.explode(missing)).filter(
        "attribute IS NOT NULL"
    )
    return findings(missing_df, "missing_required", attribute=F.col("attribute"))


def rejected_privileges(
    privileges_col: str, vocabulary: Vocabulary = ENFORCED_PRIVILEGES
) -> Column:
    """Return the distinct privileges in a grant_sets array that are null or unknown for the row's scope."""
    allowed = [
        F.when(F.col("scope") == scope, F.lit(list(names)))
        for scope, names in vocabulary.items()
    ]
    non_null = F.array_except(privileges_col, F.array(F.lit(None)))
    return F.coalesce(
        F.array_except(privileges_col, F.coalesce(*allowed, non_null)), F.array()
    )


def has_invalid_privileges(vocabulary: Vocabulary = ENFORCED_PRIVILEGES) -> Column:
    """Check whether either privilege array of a grant_sets row contains a null or unknown privilege."""
    return (
        F.size(
            F.concat(
                *(
                    rejected_privileges(name, vocabulary)
                    for name in PRIVILEGE_LISTS.values()
                )
            )
        )
        > 0
    )


def validate_privileges(
    grant_sets: DataFrame, vocabulary: Vocabulary = ENFORCED_PRIVILEGES
) -> DataFrame:
    """Return a `null_privilege` or `unknown_privilege` finding for each invalid element of either privilege array."""
    rejected_by_column = {
        name: rejected_privileges(name, vocabulary) for name in PRIVILEGE_LISTS.values()
    }
    rejected_df = explode_lists(
        grant_sets, rejected_by_column, "attribute", "privilege"
    )
    code = F.when(F.isnull("privilege"), "null_privilege").otherwise(
        "unknown_privilege"
    )
    return findings(
        rejected_df,
        code,
        kind=grants_kind(),
        attribute=F.col("attribute"),
        value="privilege",
    )


def membership_conflicts(membership_sets: DataFrame) -> DataFrame:
    """Return a `member_conflict` finding for each email listed as both admin and member in the same row."""
    conflicts_df = membership_sets.withColumn(
        "email", F.explode(F.array_intersect(*MEMBER_LISTS.values()))
    )
    conflicts_df = conflicts_df.filter("email IS NOT NULL")
    return findings(
        conflicts_df,
        "member_conflict",
        kind="membership",
        attribute="members",
        value="email",
    )


def validate_required(
    objects: DataFrame, grant_sets: DataFrame, membership_sets: DataFrame
) -> DataFrame:
    """Return the `missing_attributes` findings for all ten resource kinds."""
    return union_by_name(
        missing_attributes(objects),
        missing_attributes(grant_sets, grants_kind()),
        missing_attributes(membership_sets, "membership"),
    )


def validate_desired_state(
    objects: DataFrame, grant_sets: DataFrame, membership_sets: DataFrame
) -> DataFrame:
    """Return the distinct findings for the desired rows of the three declared tables. All checks run independently."""
    objects, grant_sets, membership_sets = (
        table.filter(is_on_side(DESIRED))
        for table in (objects, grant_sets, membership_sets)
    )
    return union_by_name(
        validate_required(objects, grant_sets, membership_sets),
        validate_privileges(grant_sets),
        membership_conflicts(membership_sets),
    ).distinct()
