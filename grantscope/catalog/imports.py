"""Import existing catalog objects into the recorded state by import id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.declarations import (
    HANDLE_KEY,
    IDENTITY_KEY,
    to_declared_tables,
    has_no_null_parts,
    with_handles,
)
from grantscope.catalog.lookups import REQUEST_KEY
from grantscope.catalog.objects import OBSERVED_ATTRIBUTES
from grantscope.findings import findings
from grantscope.functions.columns import is_on_side, map_lookup
from grantscope.functions.text import is_uuid
from grantscope.model import ADDRESS, DESIRED, MANAGED_KINDS, ORG, RECORDED, ROLE_NAME
from grantscope.operators.joins import (
    anti_join,
    flag_matches,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import first_per_key
from grantscope.session import materialize

IMPORTED = "imported"

# The importable kinds and the number of slash-separated parts in each kind's import id.
_ID_PART_COUNTS = {
    "storage_profile": 1,  # bucket
    "warehouse": 1,  # warehouse id
    "database": 2,  # warehouse id / database id
    "role": 1,  # role name
    "role_edge": 2,  # parent name / child name
    "membership": 1,  # role name
    "database_grants": 3,  # warehouse id / database id / role name
    "service_account": 1,  # credential id
}

# Maps kinds that are not catalog objects to the object kind identified by the leading parts of their id.
_LOOKUP_KINDS = {"membership": "role", "database_grants": "database"}

_IMPORT_KEY = (ORG, "object_kind", "first", "second")


def _index_by_import_id(observed: DataFrame) -> DataFrame:
    """Index observed objects by their import id parts. If profiles share a bucket, keep the one with the smallest id."""
    first = """CASE WHEN kind = 'database' THEN parent_id
                    WHEN kind IN ('warehouse', 'service_account') THEN object_id ELSE name END"""
    keyed_objects = observed.filter(F.col("kind").isin(*_ID_PART_COUNTS)).selectExpr(
        ORG,
        "kind AS object_kind",
        f"{first} AS first",
        "if(kind = 'database', object_id, child_name) AS second",
        "true AS found",
        "object_id",
        "child_name",
        *OBSERVED_ATTRIBUTES,
    )
    return first_per_key(
        keyed_objects.filter("first IS NOT NULL"), _IMPORT_KEY, ["object_id"]
    )


def resolve_import_requests(
    requests: DataFrame, observed: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return one row per import request with its `status` and, if imported, the object's id and attributes.

    The last part of an id keeps any remaining slashes, because role names may contain them. Request
    columns listed in `carry` are passed through to the output.
    """
    arity = map_lookup("kind", _ID_PART_COUNTS)
    parsed_requests = (
        requests.filter(
            (F.col("verb") == "import") & F.col("kind").isin(*MANAGED_KINDS)
        )
        .select(
            *REQUEST_KEY,
            *carry,
            "kind",
            "ref_id",
            arity.alias("arity"),
            F.split("ref_id", "/", arity).alias("pieces"),
        )
        .withColumn(
            "object_kind", F.coalesce(map_lookup("kind", _LOOKUP_KINDS), "kind")
        )
        .selectExpr(
            "*",
            "get(pieces, 0) AS first",
            "get(pieces, 1) AS second",
            "get(pieces, 2) AS role_name",
        )
    )
    roles = observed.filter("kind = 'role'").selectExpr(
        ORG, "name AS role_name", "object_id AS role_id"
    )
    joined = null_safe_join(
        null_safe_join(
            parsed_requests, _index_by_import_id(observed), _IMPORT_KEY, "left"
        ),
        roles,
        ROLE_NAME,
        "left",
    )

    status = (
        F.when(F.isnull("arity"), "unsupported")
        .when(F.expr("pieces IS NULL OR size(pieces) < arity"), "bad_arity")
        .when((F.col("kind") == "database") & ~F.forall("pieces", is_uuid), "bad_uuid")
        .when(
            F.expr("found IS NULL OR (kind = 'database_grants' AND role_id IS NULL)"),
            "not_found",
        )
        .otherwise(IMPORTED)
    )
    object_id = F.expr("""CASE kind WHEN 'role_edge' THEN ref_id
                                    WHEN 'database_grants' THEN concat_ws('/', first, second, role_id)
                                    ELSE object_id END""")
    return joined.withColumn("status", status).select(
        *REQUEST_KEY,
        "kind",
        "status",
        F.when(F.col("status") == IMPORTED, object_id).alias("object_id"),
        "ref_id",
        *OBSERVED_ATTRIBUTES,
        "child_name",
        F.expr("if(kind = 'database_grants', second, NULL)").alias("database_id"),
        "role_id",
        *carry,
    )


def import_failure_findings(import_results: DataFrame) -> DataFrame:
    """Return a finding for each failed import request."""
    failed = import_results.filter(F.col("status") != IMPORTED)
    return findings(
        failed,
        F.col("status"),
        subject="request_id",
        attribute="ref_id",
        value="ref_id",
    )


def imported_resources(import_results: DataFrame) -> DataFrame:
    """Return one row per imported resource, with the `with_handles` columns and a count of successful `requests`."""
    imported = import_results.filter(F.col("status") == IMPORTED).drop(
        "request_id", "ref_id", "status"
    )
    request_counts = imported.groupBy(*imported.columns).agg(
        F.count("*").alias("requests")
    )
    return with_handles(
        request_counts.selectExpr("*", "name AS role_name", "parent_id AS warehouse_id")
    )


def imported_state(
    import_results: DataFrame, roles: DataFrame, role_grants: DataFrame
) -> dict[str, DataFrame]:
    """Convert imported resources to recorded rows of the three declared tables.

    The address is derived from the kind and id, so importing a resource again produces the same row.
    """
    address = F.concat_ws(".", F.lit("import"), "kind", "object_id")
    return to_declared_tables(
        imported_resources(import_results).withColumn("address", address),
        RECORDED,
        roles,
        role_grants,
    )


def assign_import_addresses(
    resources: DataFrame, declared: DataFrame, recorded: DataFrame
) -> DataFrame:
    """Add a `status` to each `imported_resources` row and, if it is adopted, the `address` to record it at.

    Resources are matched by handle to desired rows whose address has no state yet. The status is
    already_recorded, unclaimed (no match), adopted (a one-to-one match) or otherwise ambiguous.
    """
    resources = materialize(flag_matches(resources, recorded, IDENTITY_KEY, "recorded"))
    desired = declared.filter(is_on_side(DESIRED) & has_no_null_parts("handle"))
    available_addresses = anti_join(
        desired, declared.filter(~is_on_side(DESIRED)), [*ADDRESS, "table"]
    ).select(*HANDLE_KEY, "address")
    candidates = union_by_name(
        available_addresses.distinct(),
        resources.filter("NOT recorded").select(*HANDLE_KEY),
    ).groupBy(*HANDLE_KEY)
    candidates = candidates.agg(
        F.min("address").alias("claimant"), F.count("*").alias("parties")
    )
    status = """CASE WHEN recorded THEN 'already_recorded' WHEN claimant IS NULL THEN 'unclaimed'
                     WHEN parties > 2 THEN 'ambiguous' ELSE 'adopted' END"""
    classified = null_safe_join(resources, candidates, HANDLE_KEY, "left").withColumn(
        "status", F.expr(status)
    )
    return classified.withColumn(
        "address", F.expr("if(status = 'adopted', claimant, NULL)")
    ).drop("claimant", "parties")
