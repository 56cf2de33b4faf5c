"""Find addresses that declare the same grant key or role membership, and would overwrite each other on every run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.grants import PRIVILEGE_LISTS, complete_grant_sets
from grantscope.catalog.memberships import MEMBER_LISTS
from grantscope.functions.columns import (
    as_set,
    grant_id,
    grants_kind,
    joined,
    is_on_side,
)
from grantscope.model import ADDRESS, DESIRED, ORG
from grantscope.operators.joins import union_by_name


def competing_declarations(
    grant_sets: DataFrame, membership_sets: DataFrame
) -> DataFrame:
    """Return one row per grant key or role desired at multiple addresses. `agree` is true if their sets match.

    Sets are compared by hash to avoid shuffling long member lists. Only the addresses are
    collected, because the report lists them.
    """

    def hash_declarations(
        df: DataFrame, kind: Column, subject: Column, list_columns: dict[bool, str]
    ) -> DataFrame:
        digest = F.sha2(F.to_json(F.array(*map(as_set, list_columns.values()))), 256)
        return df.select(
            *ADDRESS,
            kind.alias("kind"),
            subject.alias("subject"),
            digest.alias("digest")
        )

    desired_memberships = membership_sets.filter(
        is_on_side(DESIRED) & F.isnotnull("role_name")
    )
    return (
        union_by_name(
            hash_declarations(
                complete_grant_sets(grant_sets, DESIRED),
                grants_kind(),
                grant_id(),
                PRIVILEGE_LISTS,
            ),
            hash_declarations(
                desired_memberships,
                F.lit("membership"),
                F.col("role_name"),
                MEMBER_LISTS,
            ),
        )
        .groupBy(ORG, "kind", "subject")
        .agg(
            F.collect_set("address").alias("addresses"),
            F.expr("min(digest) = max(digest)").alias("agree"),
        )
        .filter("size(addresses) > 1")
        .select(
            ORG,
            "kind",
            "subject",
            F.size("addresses").cast("long").alias("declarations"),
            joined(F.sort_array("addresses")).alias("addresses"),
            "agree",
        )
    )
