"""Find resources missing from the recorded state, and prepare the declarations and imports needed to manage them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.declarations import (
    HANDLE_KEY,
    IDENTITY_KEY,
    has_no_null_parts,
    with_handles,
)
from grantscope.catalog.imports import resolve_import_requests
from grantscope.functions.columns import (
    as_set,
    grant_id,
    grants_kind,
    is_on_side,
    grant_scope,
)
from grantscope.model import DESIRED, GRANT_KEY, GRANT_TARGET, ORG, ROLE_ID, ROLE_NAME
from grantscope.operators.joins import (
    CELL,
    colocate_by_key,
    copartitioned_anti_join,
    null_safe_join,
    union_by_name,
)
from grantscope.session import materialize, materialize_table
from grantscope.sources.schemas import align_to_table_schema

_ADDRESS_PREFIX = "unmanaged."
_DIGEST_CHARS = 32


def catalog_resources(
    observed: DataFrame, roles: DataFrame, role_grants: DataFrame
) -> DataFrame:
    """Union observed objects, memberships of roles that have members, and grant keys, and apply `with_handles`."""
    roles_with_members = roles.filter(F.size(as_set("role_members.member_id")) > 0)
    grant_keys = (
        colocate_by_key(role_grants.select(*GRANT_KEY), GRANT_TARGET, ["role_id"])
        .distinct()
        .drop(CELL)
    )
    resources = union_by_name(
        observed.withColumn(
            "object_id",
            F.expr("if(kind = 'role_edge', name || '/' || child_name, object_id)"),
        ),
        roles_with_members.selectExpr(
            *ROLE_NAME, "'membership' AS kind", "role_id AS object_id"
        ),
        grant_keys.withColumns(
            {"kind": grants_kind(grant_scope()), "object_id": grant_id()}
        ),
    )
    return with_handles(resources).withColumn(
        "parent_role_name", F.expr("if(kind = 'role_edge', name, NULL)")
    )


def find_unmanaged_resources(
    resources: DataFrame, recorded: DataFrame, observed: DataFrame
) -> DataFrame:
    """Return the unrecorded resources with a `status` and, for importable ones, an `import_id`.

    Each id is checked with a dry-run import and returned only if it resolves to that same resource. Other
    resources are marked unsupported if their kind can't be imported, and unreachable otherwise.
    """
    role_names = observed.filter("kind = 'role'").selectExpr(
        ORG, "object_id AS role_id", "name AS grantee"
    )
    unmanaged = materialize(
        copartitioned_anti_join(resources, recorded, IDENTITY_KEY).drop(
            "handle", "identity"
        )
    )
    unmanaged = union_by_name(
        unmanaged.filter("role_id IS NULL"),
        null_safe_join(
            unmanaged.filter("role_id IS NOT NULL"), role_names, ROLE_ID, "left"
        ),
    )
    ref_id = """CASE WHEN kind IN ('storage_profile', 'role') THEN name
                     WHEN kind = 'membership' THEN role_name
                     WHEN kind = 'database' THEN parent_id || '/' || object_id
                     WHEN kind = 'database_grants' THEN warehouse_id || '/' || database_id || '/' || grantee
                     ELSE object_id END"""
    digest = F.md5(F.to_json(F.struct(ORG, "kind", "object_id", "identity")))
    resource_struct = F.struct(*unmanaged.drop("grantee").columns).alias("thing")
    requests = unmanaged.select(
        ORG, "kind", resource_struct, F.expr(f"{ref_id} AS ref_id")
    )
    dry_run_results = resolve_import_requests(
        requests.selectExpr("*", "0 AS request_id", "'import' AS verb"),
        observed,
        carry=["thing"],
    )
    dry_run_results = with_handles(
        dry_run_results.selectExpr(
            "thing.*", "ref_id", "(status, object_id, name) AS trial"
        )
    )
    status = """CASE WHEN trial.status = 'unsupported' THEN 'unsupported'
                     WHEN trial.object_id = object_id AND (kind != 'role_edge' OR trial.name = name) THEN 'importable'
                     ELSE 'unreachable' END"""
    classified = dry_run_results.withColumns(
        {"digest": digest, "status": F.expr(status)}
    )
    import_id = "if(status = 'importable', ref_id, NULL) AS import_id"
    return classified.selectExpr(*resources.columns, "digest", "status", import_id)


def find_undeclared_resources(unmanaged: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the unmanaged resources that match no desired row, each with an unused `address` derived from its digest.

    On a collision, the resource gets an address that sorts after every existing address with that prefix.
    """
    undeclared = copartitioned_anti_join(
        unmanaged,
        declared.filter(is_on_side(DESIRED) & has_no_null_parts("handle")),
        HANDLE_KEY,
    )
    undeclared = undeclared.withColumn(
        "stem", F.concat(F.lit(_ADDRESS_PREFIX), "digest")
    )
    base_address = F.left("address", F.lit(len(_ADDRESS_PREFIX) + _DIGEST_CHARS)).alias(
        "stem"
    )
    used_addresses = declared.filter(
        F.col("address").startswith(_ADDRESS_PREFIX)
    ).groupBy(ORG, base_address)
    joined = null_safe_join(
        undeclared,
        materialize_table(used_addresses.agg(F.max("address").alias("taken"))),
        [ORG, "stem"],
        "left",
    )
    return joined.selectExpr(
        *unmanaged.columns, "coalesce(taken || '_', stem) AS address"
    )


def import_requests(unmanaged: DataFrame) -> DataFrame:
    """Convert importable resources to lookup_requests rows. Request ids are hashes, so they are stable across runs."""
    importable = unmanaged.filter("status = 'importable'")
    requests = importable.selectExpr(
        "*", "xxhash64(digest) AS request_id", "'import' AS verb", "import_id AS ref_id"
    )
    return align_to_table_schema(requests, "lookup_requests")
