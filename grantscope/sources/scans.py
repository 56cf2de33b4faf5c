"""Flatten parsed documents into rows. Each function filters the output of `responses.parse_documents` by kind."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.findings import findings
from grantscope.functions.columns import flag, make_struct, grant_scope
from grantscope.model import CREDENTIAL_KINDS, GRANT, GRANT_TARGET, ORG
from grantscope.sources.responses import filter_by_kind


def _select_documents(documents: DataFrame, *kinds: str) -> DataFrame:
    """Filter to the given kinds, which must share a schema, and unnest the parsed body as `document`."""
    return filter_by_kind(documents, *kinds).withColumn(
        "document", F.coalesce(*(f"document.{kind}" for kind in kinds))
    )


def _explode_listing(documents: DataFrame, kind: str) -> DataFrame:
    """Explode each listing into one row per `element`, with its index as `pos`."""
    elements = _select_documents(documents, kind).select(
        "*", F.posexplode("document").alias("pos", "element")
    )
    return elements.withColumn("pos", F.col("pos").cast("long")).drop("document")


def warehouses(documents: DataFrame) -> DataFrame:
    """Extract one row per listed warehouse, with its page and position."""
    return _explode_listing(documents, "warehouses").selectExpr(
        ORG,
        "target AS page",
        "pos",
        "element.id AS warehouse_id",
        "element.name AS warehouse_name",
        "element.region",
        "element.storage_profile_id",
    )


def members(documents: DataFrame) -> DataFrame:
    """Extract one row per listed member, with its page and position."""
    return _explode_listing(documents, "members").selectExpr(
        ORG, "target AS page", "pos", "element.id AS member_id", "element.email"
    )


def databases(documents: DataFrame, *keep: str) -> DataFrame:
    """Extract databases, using the dot-separated namespace as the name."""
    return _select_documents(documents, "database").selectExpr(
        ORG,
        "target AS database_id",
        "warehouse_id",
        "array_join(document.namespace, '.') AS database_name",
        "document.properties.location",
        "document.properties.location IS NULL AS missing_location",
        *keep,
    )


def storage_profiles(documents: DataFrame) -> DataFrame:
    """Extract storage profiles. The organization and profile ids come from the request, not the response body."""
    fields = ("account_id", "region", "bucket", "role_arn", "external_id")
    return _select_documents(documents, "storage_profile").selectExpr(
        ORG, "target AS storage_profile_id", *(f"document.{field}" for field in fields)
    )


def credentials(documents: DataFrame, *keep: str) -> DataFrame:
    """Extract service accounts and IAM role mappings. A mapping's name defaults to `<role_id>-<aws_role_arn>`."""
    arn = F.when(F.col("kind") == "iam_role_mapping", F.col("document.aws_role_arn"))
    return _select_documents(documents, *CREDENTIAL_KINDS).select(
        ORG,
        "kind",
        F.col("target").alias("credential_id"),
        F.coalesce(
            "document.name", F.concat("document.role_id", F.lit("-"), arn)
        ).alias("name"),
        "document.role_id",
        arn.alias("aws_role_arn"),
        *keep,
    )


def roles(documents: DataFrame, *keep: str) -> DataFrame:
    """Extract roles in the `catalog_roles` schema, with direct children and direct members only."""
    member_struct = (
        "struct(member.id AS member_id, member.email, member.withAdmin AS with_admin)"
    )
    return _select_documents(documents, "role").selectExpr(
        "document.id AS role_id",
        ORG,
        "target AS role_name",
        "document.children.name AS children",
        f"transform(document.members, member -> {member_struct}) AS role_members",
        *keep,
    )


def _is_complete_grant(element: Column) -> Column:
    return element["role"]["id"].isNotNull() & element["privilege"].isNotNull()


def extract_complete_grants(listing: Column | str) -> Column:
    """Return a (role_id, privilege, with_grant) struct per complete grant in a parsed listing, keeping duplicates."""

    def to_grant_struct(element: Column) -> Column:
        with_grant = flag(element["withGrant"])
        return make_struct(
            role_id=element["role"]["id"],
            privilege=element["privilege"],
            with_grant=with_grant,
        )

    return F.transform(F.filter(listing, _is_complete_grant), to_grant_struct)


def with_grant_target(responses: DataFrame) -> DataFrame:
    """Add the `database_id` that a grants response targets, or null if the target is the warehouse itself."""
    return responses.withColumn("database_id", F.nullif("target", "warehouse_id"))


def grants(documents: DataFrame) -> DataFrame:
    """Extract the distinct grants from each listing."""
    listings = with_grant_target(_select_documents(documents, "grants"))
    distinct_grants = listings.select(
        *GRANT_TARGET, F.inline(extract_complete_grants("document"))
    ).distinct()
    return distinct_grants.select(ORG, grant_scope().alias("scope"), *GRANT[1:])


def partial_grant_findings(documents: DataFrame) -> DataFrame:
    """Return a finding for each listed grant missing a role id or privilege, with its index as the value."""
    incomplete_grants = _explode_listing(documents, "grants").filter(
        ~_is_complete_grant(F.col("element"))
    )
    attribute = F.when(F.isnull("element.role.id"), "role.id").otherwise("privilege")
    return findings(
        incomplete_grants,
        "incomplete_grant",
        subject="target",
        attribute=attribute,
        value="pos",
    )


def location_findings(scanned_databases: DataFrame) -> DataFrame:
    """Return a finding for each database without a storage location."""
    missing_location = scanned_databases.filter("missing_location")
    return findings(
        missing_location,
        "no_location",
        kind="database",
        subject="database_id",
        attribute="location",
    )


def malformed_findings(quarantined: DataFrame) -> DataFrame:
    """Return a finding for each quarantined response, with its `seq` as the value."""
    return findings(
        quarantined, F.col("reason"), subject="target", attribute="body", value="seq"
    )
