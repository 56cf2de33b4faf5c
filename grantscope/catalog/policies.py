"""Render and parse the IAM policies that give the catalog service access to a bucket."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import let, make_struct
from grantscope.functions.json import parse_json_object, member, one_or_many
from grantscope.model import ORG

ACCESS_POLICY_VERSION = "2012-10-17"
TRUST_POLICY_VERSION = "2008-10-17"
TRUST_ACTIONS = ("sts:AssumeRole", "sts:TagSession")

# Placeholders for the identity of the catalog service; pass the real ones as options.
SERVICE_PRINCIPAL = "arn:aws:iam::000000000000:root"
SERVICE_SIGNER = "arn:aws:iam::000000000000:role/CatalogSigner*"

_POLICY_SCHEMA = """Version string, Statement array<struct<
    Effect: string, Action: array<string>, Resource: array<string>, Principal: struct<AWS: string>,
    Condition: struct<StringEquals: struct<`sts:ExternalId`: string>, ArnLike: struct<`aws:PrincipalArn`: string>>>>"""


@dataclass(frozen=True)
class BucketAccess:
    """The S3 actions that a policy allows on a bucket and on the objects in it."""

    on_bucket: Sequence[str]
    on_objects: Sequence[str]

    def by_resource(self) -> list[tuple[Column, Sequence[str]]]:
        """Return (resource ARN, actions) pairs for the row's `bucket` and for its objects."""
        bucket_arn = F.concat(F.lit("arn:aws:s3:::"), "bucket")
        return [
            (bucket_arn, self.on_bucket),
            (F.concat(bucket_arn, F.lit("/*")), self.on_objects),
        ]


READ_ONLY = BucketAccess(
    on_bucket=("s3:ListBucket", "s3:GetBucketLocation", "s3:GetBucketNotification"),
    on_objects=("s3:GetObject",),
)
READ_WRITE = BucketAccess(
    on_bucket=(*READ_ONLY.on_bucket, "s3:PutBucketNotification"),
    on_objects=(
        "s3:PutObject",
        "s3:GetObject",
        "s3:DeleteObject",
        "s3:PutObjectAcl",
        "s3:AbortMultipartUpload",
    ),
)


def _build_access_policy(access: BucketAccess) -> Column:
    statements = [
        make_struct(Effect="Allow", Action=list(actions), Resource=F.array(resource))
        for resource, actions in access.by_resource()
    ]
    return F.to_json(
        make_struct(Version=ACCESS_POLICY_VERSION, Statement=F.array(*statements))
    )


def _build_trust_policy(principal: str, signer: str) -> Column:
    condition = make_struct(
        StringEquals=make_struct(**{"sts:ExternalId": F.col(ORG)}),
        ArnLike=make_struct(**{"aws:PrincipalArn": signer}),
    )
    statement = make_struct(
        Effect="Allow",
        Principal=make_struct(AWS=principal),
        Action=list(TRUST_ACTIONS),
        Condition=condition,
    )
    return F.to_json(
        make_struct(Version=TRUST_POLICY_VERSION, Statement=F.array(statement))
    )


def bucket_policies(
    buckets: DataFrame, principal: str = SERVICE_PRINCIPAL, signer: str = SERVICE_SIGNER
) -> DataFrame:
    """Render the read_write, read_only and trust `policy` of each distinct organization and bucket as a JSON `document`."""
    documents = {
        "read_write": _build_access_policy(READ_WRITE),
        "read_only": _build_access_policy(READ_ONLY),
        "trust": _build_trust_policy(principal, signer),
    }
    rendered = F.inline(
        F.array(
            *(
                make_struct(policy=name, document=document)
                for name, document in documents.items()
            )
        )
    )
    return buckets.select(ORG, "bucket").dropna().distinct().select("*", rendered)


def parse_statements(document: Column | str) -> Column:
    """Parse a policy into an array of normalized statements, or null if it is not a valid JSON object.

    Each statement has `effect`, the arrays `actions`, `resources` and `principals`, and the conditions
    `external_id` and `signer`.
    """

    def normalize_statement(statement: Column) -> Column:
        def get_string(*path: str) -> Column:
            return F.try_variant_get(member(statement, *path), "$", "string")

        is_string_principal = (
            F.schema_of_variant(member(statement, "Principal")) == "STRING"
        )
        return make_struct(
            effect=get_string("Effect"),
            actions=one_or_many(member(statement, "Action")),
            resources=one_or_many(member(statement, "Resource")),
            principals=F.when(
                is_string_principal, F.array(get_string("Principal"))
            ).otherwise(one_or_many(member(statement, "Principal", "AWS"))),
            external_id=get_string("Condition", "StringEquals", "sts:ExternalId"),
            signer=get_string("Condition", "ArnLike", "aws:PrincipalArn"),
        )

    def extract_statements(policy: Column) -> Column:
        return F.when(
            policy.isNotNull(),
            F.transform(
                one_or_many(member(policy, "Statement"), "variant"), normalize_statement
            ),
        )

    return let(parse_json_object(document), extract_statements)


def policy_actions(documents: DataFrame) -> DataFrame:
    """Flatten the output of `bucket_policies` into one row per policy and action.

    These documents have a fixed schema, so one `from_json` call replaces the many extractions in `parse_statements`.
    """
    parsed = documents.selectExpr(
        "*", f"inline(array(from_json(document, '{_POLICY_SCHEMA}')))"
    )
    return parsed.selectExpr("*", "inline(Statement)").selectExpr(
        ORG,
        "bucket",
        "policy",
        "explode(Action) AS action",
        "Version AS version",
        "Effect AS effect",
        "get(Resource, 0) AS resource",
        "Principal.AWS AS principal",
        "Condition.StringEquals.`sts:ExternalId` AS external_id",
        "Condition.ArnLike.`aws:PrincipalArn` AS signer",
    )
