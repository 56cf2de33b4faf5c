"""Plan and record changes to storage profiles, warehouses, databases, roles and credentials."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.findings import findings
from grantscope.functions.columns import flag, kind_has_attribute, is_on_side
from grantscope.model import (
    DESIRED,
    LEGACY,
    ORG,
    RECORDED,
    REQUIRED_ATTRIBUTES,
    ROLE_NAME,
)
from grantscope.operators.joins import sparse_anti_join, flag_matches
from grantscope.sources.schemas import align_to_table_schema

OBJECT_KEY = (ORG, "kind", "address")
ATTRIBUTES = (
    "object_id",
    "name",
    "parent_id",
    "region",
    "role_arn",
    "external_id",
    "location",
    "force_destroy",
)

# User-configured attributes by kind. The others are assigned by the service.
_CONFIGURED_ATTRIBUTES_BY_KIND = {
    kind: names for kind, names in REQUIRED_ATTRIBUTES.items() if kind != "role_edge"
}
_CONFIGURED_ATTRIBUTES_BY_KIND["role"] = ("name", "force_destroy")
_CONFIGURABLE_ATTRIBUTES = sorted(
    {name for names in _CONFIGURED_ATTRIBUTES_BY_KIND.values() for name in names}
)

_SKIPPED_ACTIONS = ("blocked", "invalid", "unsupported")


def _list_matching_attributes(condition: str) -> Column:
    """Return the kind's configured attributes that match `condition`, a SQL template on `{name}`, comma-separated or null."""
    matches = (
        F.when(
            kind_has_attribute(name, _CONFIGURED_ATTRIBUTES_BY_KIND)
            & F.expr(condition.format(name=name)),
            name,
        )
        for name in _CONFIGURABLE_ATTRIBUTES
    )
    return F.nullif(F.concat_ws(",", *matches), F.lit(""))


def plan_objects(declared_objects: DataFrame) -> DataFrame:
    """Pair each address's `desired` row with its `old` row, and derive the `action` and the `changed` attributes.

    Only roles can be updated in place. A changed database is replaced, and the service does not support
    changes to other kinds. For an invalid row, `missing` lists the missing attributes.
    """
    objects = declared_objects.filter(
        F.col("kind").isin(*_CONFIGURED_ATTRIBUTES_BY_KIND)
    ).withColumn("force_destroy", flag("force_destroy"))
    row_struct = F.struct("side", *ATTRIBUTES)

    def first_on_side(side: str) -> Column:
        return F.first(F.when(is_on_side(side), row_struct), ignorenulls=True)

    action_sql = """CASE WHEN desired IS NULL THEN 'delete'
                     WHEN missing IS NOT NULL THEN 'invalid'
                     WHEN old IS NULL THEN 'create'
                     WHEN changed IS NULL THEN 'same'
                     WHEN kind = 'role' THEN 'update'
                     WHEN kind = 'database' THEN 'replace'
                     ELSE 'unsupported' END"""
    is_comparable = F.expr(
        "desired IS NOT NULL AND old IS NOT NULL AND missing IS NULL"
    )
    return (
        objects.groupBy(*OBJECT_KEY)
        .agg(
            first_on_side(DESIRED).alias("desired"),
            F.coalesce(first_on_side(RECORDED), first_on_side(LEGACY)).alias("old"),
        )
        .withColumn(
            "missing",
            F.when(
                F.isnotnull("desired"),
                _list_matching_attributes("desired.{name} IS NULL"),
            ),
        )
        .withColumn(
            "changed",
            F.when(
                is_comparable,
                _list_matching_attributes("desired.{name} IS DISTINCT FROM old.{name}"),
            ),
        )
        .selectExpr(
            *OBJECT_KEY,
            f"{action_sql} AS action",
            "changed",
            "old.object_id",
            "missing",
            "desired",
            "old",
        )
    )


def block_roles_in_use(plan: DataFrame, roles_in_use: DataFrame) -> DataFrame:
    """Mark a role deletion as `blocked` if the role is still in use and was not recorded with `force_destroy`."""
    is_unforced_deletion = F.expr(
        "kind = 'role' AND action = 'delete' AND NOT old.force_destroy"
    )
    deletions = plan.filter(is_unforced_deletion).withColumn(
        "role_name", F.col("old.name")
    )
    checked_deletions = flag_matches(deletions, roles_in_use, ROLE_NAME, "in_use")
    checked_deletions = checked_deletions.withColumn(
        "action", F.expr("if(in_use, 'blocked', action)")
    )
    return plan.filter(~is_unforced_deletion).union(
        checked_deletions.select(*plan.columns)
    )


def get_planned_objects(plan: DataFrame) -> DataFrame:
    """Return the objects that exist after the plan is applied, with their `action` and `ATTRIBUTES`.

    A created or replaced object has no service-assigned attributes yet. An updated one keeps them.
    """

    def resolve_attribute(name: str) -> Column:
        is_configured = kind_has_attribute(name, _CONFIGURED_ATTRIBUTES_BY_KIND)
        new_value = F.when(is_configured, F.col(f"desired.{name}"))
        if name == "name":
            new_value = new_value.otherwise(
                F.expr("concat(desired.parent_id, '-', desired.role_arn)")
            )
        return (
            F.when(F.expr("action IN ('create', 'replace')"), new_value)
            .when(F.expr("action = 'update'") & is_configured, new_value)
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
        )

    remaining = plan.filter(
        "action != 'delete' AND (old IS NOT NULL OR action = 'create')"
    )
    return remaining.select(
        *OBJECT_KEY, "action", *map(resolve_attribute, ATTRIBUTES)
    ).fillna({"force_destroy": False})


def apply_object_changes(declared_objects: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the recorded and legacy rows after applying the plan's upserts and deletes by address. Idempotent."""
    changes = plan.filter("action IN ('create', 'replace', 'update', 'delete')")
    unchanged = sparse_anti_join(
        declared_objects.filter(is_on_side(RECORDED, LEGACY)), changes, OBJECT_KEY
    ).distinct()
    return unchanged.unionByName(
        align_to_table_schema(
            get_planned_objects(changes).withColumn("side", F.lit(RECORDED)),
            "declared_objects",
        )
    )


def skipped_change_findings(plan: DataFrame) -> DataFrame:
    """Return a finding for each blocked, invalid or unsupported change, listing the missing or changed attributes."""
    skipped = plan.filter(F.col("action").isin(*_SKIPPED_ACTIONS))
    return findings(
        skipped,
        F.col("action"),
        attribute=F.coalesce("missing", "changed"),
        value="object_id",
    )
