"""Propagate a database's or role's identity change to everything that references it.

Grants and credentials reference objects by id, which changes when an object is recreated. Memberships
and edges reference roles by name, which changes on rename. An id that the service has not assigned yet
is written as the placeholder `${address}`, using the address of the object that will receive it.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.edges import declared_edges, has_both_endpoints, observed_edges
from grantscope.catalog.grants import (
    PRIVILEGE_LISTS,
    complete_grant_sets,
    explode_grants,
    has_complete_key,
    observed_grants,
)
from grantscope.catalog.roles import validate_renames
from grantscope.catalog.upgrade import backfill_database_ids, backfill_grant_ids
from grantscope.catalog.validation import has_invalid_privileges
from grantscope.functions.columns import (
    grant_id,
    grants_kind,
    joined,
    join_or_null,
    is_on_side,
    grant_scope,
    collect_set_where,
)
from grantscope.model import (
    ADDRESS,
    CREDENTIAL_KINDS,
    DESIRED,
    EDGE,
    GRANT,
    GRANT_KEY,
    ORG,
    RECORDED,
    ROLE_ID,
    ROLE_NAME,
)
from grantscope.operators.joins import (
    anti_join,
    flag_matches,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import first_per_key
from grantscope.plans.objects import plan_objects
from grantscope.session import run_in_parallel, materialize

DETACH, DELETE, RENAME, CREATE, ATTACH = range(1, 6)

STEP_COLUMNS = (
    ORG,
    "step",
    "action",
    "kind",
    "address",
    "subject",
    "becomes",
    *PRIVILEGE_LISTS.values(),
    "causes",
)

_PLACEHOLDER = "concat('$', '{', address, '}')"


def plan_cascade(
    objects: DataFrame,
    grant_sets: DataFrame,
    membership_sets: DataFrame,
    roles: DataFrame,
    databases: DataFrame,
    role_grants: DataFrame,
) -> DataFrame:
    """Return one row per operation, with `STEP_COLUMNS`. Operations in the same `step` can run in parallel.

    1. Detach: remove grants, credentials, memberships and edges from the objects being replaced.
    2. Delete the databases and roles being replaced.
    3. Rename roles, and update the declarations that reference them to the new name.
    4. Create the replacements, or adopt those that already exist.
    5. Attach: add grants, credentials, memberships and edges to the new objects. Undeclared grants,
       members and edges are also carried over, with a null address, so that none is silently lost.
       So are the grants of a key that is declared with an invalid privilege, which gets a `hold_back` row.

    `subject` is the current identity and `becomes` is the identity after the change. `causes` lists
    the changes that triggered the operation, each formatted as `cause:address`.
    """
    plan = materialize(plan_objects(objects.filter("kind IN ('database', 'role')")))
    moves = union_by_name(
        _find_replaced_databases(plan, objects, databases),
        _find_moved_roles(plan, roles),
    )
    moves = materialize(
        moves.withColumn("causes", F.concat_ws(":", "cause", "address"))
    )
    legacy = backfill_grant_ids(grant_sets, roles, databases).filter("resolved")
    planners = [
        partial(_build_moved_object_steps, moves),
        partial(_build_grant_steps, moves, grant_sets, legacy, role_grants),
        partial(_build_credential_steps, moves, objects),
        partial(_build_name_keyed_steps, moves, objects, membership_sets, roles),
    ]
    return union_by_name(*run_in_parallel(roles.sparkSession, planners)).select(
        *STEP_COLUMNS
    )


def _find_replaced_databases(
    plan: DataFrame, objects: DataFrame, databases: DataFrame
) -> DataFrame:
    """Return databases whose name or warehouse changes, with the columns of `_find_moved_roles` plus `new_parent`."""
    legacy_ids = backfill_database_ids(objects, databases).selectExpr(
        *ADDRESS, "object_id AS legacy_id"
    )
    return null_safe_join(
        plan.filter("action = 'replace'"), legacy_ids, ADDRESS, "left"
    ).selectExpr(
        *ADDRESS,
        "kind",
        "'database_replaced' AS cause",
        "coalesce(object_id, legacy_id) AS old_id",
        f"{_PLACEHOLDER} AS new_id",
        "old.name AS old_name",
        "desired.name AS new_name",
        "desired.parent_id AS new_parent",
        "coalesce(object_id, legacy_id) IS NOT NULL AS deleted",
        "true AS created",
    )


def _find_moved_roles(plan: DataFrame, roles: DataFrame) -> DataFrame:
    """Return recorded roles whose id or name changes, with the `cause`.

    role_replaced: the plan deletes the role and creates one with the same name at another address.
    role_vanished: the role is still desired, but missing from the catalog. role_recreated: the role was
    recreated manually, so the recorded id is stale. role_renamed: only the name changes.
    """
    role_plan = plan.filter("kind = 'role'")
    successors = role_plan.filter("action = 'create'").groupBy(
        ORG, F.col("desired.name").alias("role_name")
    )
    candidates = role_plan.filter("action IN ('same', 'update', 'delete')").withColumn(
        "role_name", F.col("old.name")
    )
    candidates = null_safe_join(
        candidates, roles.select(*ROLE_NAME, "role_id"), ROLE_NAME, "left"
    )
    candidates = null_safe_join(
        candidates,
        successors.agg(F.min("address").alias("successor")),
        ROLE_NAME,
        "left",
    )
    candidates = candidates.filter("action != 'delete' OR successor IS NOT NULL")
    candidates = materialize(
        candidates.withColumn("new_name", F.coalesce("desired.name", "role_name"))
    )

    rename_key = [*ROLE_ID, "new_name"]
    valid_renames = validate_renames(
        roles, candidates.select(*rename_key).distinct()
    ).filter("refusal IS NULL")
    cause_sql = """CASE WHEN action = 'delete' THEN 'role_replaced'
                    WHEN role_id IS NULL THEN 'role_vanished'
                    WHEN role_id != object_id THEN 'role_recreated'
                    WHEN renamed THEN 'role_renamed' END"""
    return (
        flag_matches(candidates, valid_renames, rename_key, "renamed")
        .withColumn("address", F.expr("if(action = 'delete', successor, address)"))
        .withColumn("created", F.expr("action = 'delete' OR role_id IS NULL"))
        .selectExpr(
            *ADDRESS,
            "kind",
            f"{cause_sql} AS cause",
            "if(action = 'delete', coalesce(role_id, object_id), coalesce(object_id, role_id)) AS old_id",
            f"if(created, {_PLACEHOLDER}, role_id) AS new_id",
            "role_name AS old_name",
            "if(renamed OR created, new_name, role_name) AS new_name",
            "action = 'delete' AND role_id IS NOT NULL AS deleted",
            "created",
        )
        .filter("cause IS NOT NULL")
    )


def _attach_move(
    df: DataFrame, column: str, moves: DataFrame, kind: str, match_on: str
) -> DataFrame:
    """Add `<column>_move`: the move of the referenced object, or null. `match_on` is "id" or "name"."""
    join_key = [ORG, column]
    relevant_moves = moves.filter(F.col("kind") == kind).filter(
        "old_id != new_id" if match_on == "id" else "old_name IS NOT NULL"
    )
    unique_moves = first_per_key(
        relevant_moves.withColumn(column, F.col(f"old_{match_on}")),
        join_key,
        ["address"],
    )
    move_sql = f"struct(new_{match_on} AS value, new_parent, deleted, created, old_id != new_id AS renewed, causes)"
    return null_safe_join(
        df,
        unique_moves.selectExpr(*join_key, f"{move_sql} AS {column}_move"),
        join_key,
        "left",
    )


def _rewrite_references(df: DataFrame, *reference_columns: str) -> DataFrame:
    """Filter to the rows affected by a move, and add the `subject`, `becomes` and `causes` columns."""
    return df.filter(
        " OR ".join(f"{column}_move IS NOT NULL" for column in reference_columns)
    ).withColumns(
        {
            "subject": F.concat_ws("/", *reference_columns),
            "becomes": F.concat_ws(
                "/",
                *(
                    F.coalesce(f"{column}_move.value", column)
                    for column in reference_columns
                ),
            ),
            "causes": joined(
                F.array_distinct(
                    F.array(*(f"{column}_move.causes" for column in reference_columns))
                )
            ),
        }
    )


def _build_step(df: DataFrame, step: int, action: str) -> DataFrame:
    labelled = df.withColumns({"step": F.lit(step), "action": F.lit(action)})
    excluded_columns = ("becomes",) if step in (DETACH, DELETE) else ()
    return labelled.select(
        *(
            name
            for name in STEP_COLUMNS
            if name in labelled.columns and name not in excluded_columns
        )
    )


def _build_moved_object_steps(moves: DataFrame) -> DataFrame:
    """Build the steps that delete, rename, create or adopt the moved databases and roles."""
    by_id = moves.withColumnsRenamed({"old_id": "subject", "new_id": "becomes"})
    by_name = moves.withColumnsRenamed({"old_name": "subject", "new_name": "becomes"})
    return union_by_name(
        _build_step(by_id.filter("deleted"), DELETE, "delete"),
        _build_step(
            by_name.filter("NOT created AND subject != becomes"), RENAME, "rename"
        ),
        _build_step(by_id.filter("created"), CREATE, "create"),
        _build_step(
            by_id.filter("NOT created AND subject != becomes"), CREATE, "adopt"
        ),
    )


def _build_grant_steps(
    moves: DataFrame, grant_sets: DataFrame, legacy: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Build the steps that revoke observed grants under an old id and add desired grants under the new one."""

    def rewrite_grant_keys(df: DataFrame) -> DataFrame:
        df = _attach_move(
            _attach_move(df, "database_id", moves, "database", "id"),
            "role_id",
            moves,
            "role",
            "id",
        )
        new_warehouse_id = F.coalesce("database_id_move.new_parent", "warehouse_id")
        return _rewrite_references(df, "database_id", "role_id").withColumns(
            {
                "subject": grant_id(),
                "becomes": F.concat_ws("/", new_warehouse_id, "becomes"),
            }
        )

    def collect_privileges(with_grant: bool) -> Column:
        return join_or_null(
            collect_set_where(F.col("with_grant") == with_grant, "privilege")
        )

    def aggregate_by_key(grants: DataFrame) -> DataFrame:
        privilege_aggs = (
            collect_privileges(with_grant).alias(name)
            for with_grant, name in PRIVILEGE_LISTS.items()
        )
        grouped = grants.groupBy(*GRANT_KEY, "subject", "becomes", "causes")
        return grouped.agg(
            F.min("address").alias("address"), *privilege_aggs
        ).withColumn("kind", grants_kind(grant_scope()))

    # As in `GrantPlan`, ignore invalid declarations so that a typo cannot cause grants to be lost.
    desired = complete_grant_sets(grant_sets, DESIRED)
    invalid = desired.filter(has_invalid_privileges())
    incomplete = grant_sets.filter(is_on_side(DESIRED) & ~has_complete_key())
    recorded = anti_join(
        union_by_name(complete_grant_sets(grant_sets, RECORDED), legacy),
        incomplete,
        [*ADDRESS, "scope"],
    )
    all_grants = union_by_name(
        explode_grants(anti_join(desired, invalid, GRANT_KEY)).select(
            *GRANT, "address"
        ),
        invalid.select(*GRANT_KEY, "address"),
        observed_grants(role_grants),
    )
    grants = materialize(rewrite_grant_keys(all_grants).distinct())
    observed = grants.filter("address IS NULL")
    desired_grants = grants.dropna(subset=["address", "privilege"])
    carried_over = anti_join(
        observed,
        anti_join(union_by_name(desired, recorded), invalid, GRANT_KEY),
        GRANT_KEY,
    )
    return union_by_name(
        _build_step(aggregate_by_key(observed), DETACH, "revoke"),
        _build_step(
            aggregate_by_key(union_by_name(desired_grants, carried_over)),
            ATTACH,
            "grant",
        ),
        _build_step(
            aggregate_by_key(grants.filter("privilege IS NULL")), ATTACH, "hold_back"
        ),
    )


def _build_credential_steps(moves: DataFrame, objects: DataFrame) -> DataFrame:
    """Build the steps that delete and recreate affected credentials, since a credential's role is immutable."""
    credentials = objects.filter(F.col("kind").isin(*CREDENTIAL_KINDS)).select(
        *ADDRESS, "kind", "side", "parent_id"
    )
    affected = _rewrite_references(
        _attach_move(credentials.distinct(), "parent_id", moves, "role", "id"),
        "parent_id",
    )
    return union_by_name(
        _build_step(affected.filter(is_on_side(RECORDED)), DETACH, "delete"),
        _build_step(affected.filter(is_on_side(DESIRED)), ATTACH, "create"),
    )


def _build_name_keyed_steps(
    moves: DataFrame, objects: DataFrame, membership_sets: DataFrame, roles: DataFrame
) -> DataFrame:
    """Build the steps for memberships and edges, which survive a rename but must be re-added to a recreated role."""
    endpoints = ["parent_role_name", "child_role_name"]
    declared = union_by_name(
        membership_sets.selectExpr(
            *ADDRESS, "side", "'membership' AS kind", "role_name AS parent_role_name"
        ),
        declared_edges(objects)
        .filter(has_both_endpoints())
        .select(*ADDRESS, "side", "kind", *endpoints),
    ).filter(is_on_side(DESIRED, RECORDED))
    existing = union_by_name(
        roles.filter("size(role_members) > 0").selectExpr(
            ORG, "'membership' AS kind", "role_name AS parent_role_name"
        ),
        observed_edges(roles).withColumn("kind", F.lit("role_edge")),
    )
    side_flags = (F.max(is_on_side(side)).alias(side) for side in (DESIRED, RECORDED))
    relations = union_by_name(
        declared.groupBy(*ADDRESS, "kind", *endpoints).agg(*side_flags),
        anti_join(existing, declared, EDGE),
    )
    for endpoint in endpoints:
        relations = _attach_move(relations, endpoint, moves, "role", "name")
    relations = materialize(
        flag_matches(
            _rewrite_references(relations, *endpoints),
            observed_edges(roles),
            EDGE,
            "observed",
        )
    )

    def any_endpoint_is(move_flag: str) -> str:
        return (
            "("
            + " OR ".join(f"{endpoint}_move.{move_flag}" for endpoint in endpoints)
            + ")"
        )

    needs_reattach = (
        f"{any_endpoint_is('created')} OR {any_endpoint_is('renewed')} AND NOT observed"
    )
    is_carried_over = f"address IS NULL AND {any_endpoint_is('deleted')}"
    return union_by_name(
        _build_step(
            relations.filter(
                f"recorded AND {any_endpoint_is('deleted')} OR {is_carried_over}"
            ),
            DETACH,
            "remove",
        ),
        _build_step(
            relations.filter("address IS NOT NULL AND subject != becomes"),
            RENAME,
            "retarget",
        ),
        _build_step(
            relations.filter(f"desired AND ({needs_reattach}) OR {is_carried_over}"),
            ATTACH,
            "add",
        ),
    )
