"""Batch changes into request bodies for the service API.

Every request has a `kind`, the columns that identify its target, an `action`, the `phase` in which to
send it, the number of `entries` and the JSON `body`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import grants_kind, grant_scope, map_lookup
from grantscope.model import (
    ADD,
    GRANT_TARGET,
    ORG,
    PHASES,
    REMOVE,
    ROLE_NAME,
    TEARDOWN_PHASES,
)
from grantscope.operators.joins import sparse_left_join, union_by_name
from grantscope.plans.objects import ATTRIBUTES, OBJECT_KEY, get_planned_objects

DEFAULT_BATCH_SIZE = 10_000


def _batch_changes(
    changes: DataFrame,
    target_keys: Sequence[str],
    order_by: Sequence[Column | str],
    element: Column,
    batch_size: int | None,
) -> DataFrame:
    """Group changes by target and action into a `body` array of `element` values, sorted by `order_by`.

    The caller serializes the array to JSON. Targets with more than `batch_size` changes are hash-partitioned
    into numbered parts of about that size, so that no task collects a large target in full. If `batch_size`
    is None, the body size is unbounded.
    """
    keys = [*target_keys, "action", "phase"]
    entries = changes.select(
        *keys, F.struct(*order_by, element.alias("element")).alias("entry")
    )
    if batch_size is not None:
        part_counts = (
            entries.groupBy(*keys)
            .agg(F.ceil(F.count("*") / batch_size).alias("parts"))
            .filter("parts > 1")
        )
        part = F.expr("int(pmod(xxhash64(entry), coalesce(parts, 1))) + 1")
        entries = sparse_left_join(entries, part_counts, keys).withColumn("part", part)
        keys = [*keys, "part"]
    body = F.sort_array(F.collect_list("entry"))["element"]
    return entries.groupBy(*keys).agg(F.count("*").alias("entries"), body.alias("body"))


def grant_requests(
    changes: DataFrame, batch_size: int | None = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Build requests per warehouse or database, with entries sorted by `with_grant` (false first), role and privilege."""
    element = F.expr("struct(role_id AS roleId, privilege, with_grant AS withGrant)")
    batches = _batch_changes(
        changes,
        GRANT_TARGET,
        ["with_grant", "role_id", "privilege"],
        element,
        batch_size,
    )
    return batches.withColumns(
        {"body": F.to_json("body"), "kind": grants_kind(grant_scope())}
    )


def member_requests(
    changes: DataFrame, batch_size: int | None = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Build requests per role, with entries sorted admins first, then by member id. Removals contain only ids."""
    element = F.expr("struct(member_id AS memberId, with_admin AS withAdmin)")
    batches = _batch_changes(
        changes,
        ROLE_NAME,
        [(~F.col("with_admin")).alias("plain"), "member_id"],
        element,
        batch_size,
    )
    body = F.when(F.col("action") == ADD, F.to_json("body")).otherwise(
        F.to_json("body.memberId")
    )
    return batches.withColumns({"body": body, "kind": F.lit("membership")})


def add_request_steps(requests: DataFrame) -> DataFrame:
    """Add a `step` column that orders requests within a phase: dependents are removed first and created last."""
    remove_step = map_lookup("kind", TEARDOWN_PHASES)
    add_step = max(TEARDOWN_PHASES.values()) + 1 - remove_step
    return requests.withColumn(
        "step",
        F.when(F.col("phase") == PHASES[REMOVE], remove_step).otherwise(add_step),
    )


def edge_requests(changes: DataFrame) -> DataFrame:
    """Build one request per edge, targeting the parent role."""
    return changes.selectExpr(
        ORG,
        "parent_role_name AS role_name",
        "action",
        "phase",
        "1L AS entries",
        "to_json(struct(child_role_name AS roleName)) AS body",
        "'role_edge' AS kind",
    )


def build_object_requests(plan: DataFrame) -> DataFrame:
    """Build one request per object to delete, create or update. A replacement is a delete followed by a create."""
    body = F.to_json(
        F.struct(
            *ATTRIBUTES[:-1],
            F.expr("if(kind = 'role', force_destroy, NULL) AS force_destroy"),
        )
    )

    def to_requests(df: DataFrame, action: Column, phase: int) -> DataFrame:
        columns = {
            "action": action,
            "phase": F.lit(phase),
            "entries": F.lit(1).cast("long"),
            "body": body,
        }
        return df.select(
            *OBJECT_KEY, *(column.alias(name) for name, column in columns.items())
        )

    deletes = plan.filter("action IN ('delete', 'replace')").select(
        *OBJECT_KEY, "old.*"
    )
    upserts = get_planned_objects(
        plan.filter("action IN ('create', 'replace', 'update')")
    )
    return union_by_name(
        to_requests(deletes, F.lit("delete"), PHASES[REMOVE]),
        to_requests(
            upserts, F.expr("if(action = 'update', 'update', 'create')"), PHASES[ADD]
        ),
    )
