"""Compare the policies deployed on storage profiles with the service's requirements. No check needs a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.policies import (
    READ_WRITE,
    SERVICE_PRINCIPAL,
    SERVICE_SIGNER,
    TRUST_ACTIONS,
    parse_statements,
)
from grantscope.functions.columns import evaluate_once, make_struct
from grantscope.functions.text import ascii_lower, matches_wildcards
from grantscope.model import ORG

PROFILE_KEY = (ORG, "storage_profile_id")


def _with_statements(profiles: DataFrame, policy_column: str) -> DataFrame:
    return profiles.withColumn(
        "statements", evaluate_once(parse_statements(policy_column))
    )


def _required_permissions() -> Column:
    """Return the (effect, action, resource) triples of the read-write policy for the row's bucket."""
    return F.array(
        *(
            make_struct(effect="Allow", action=action, resource=resource)
            for resource, actions in READ_WRITE.by_resource()
            for action in actions
        )
    )


def policy_drift(profiles: DataFrame) -> DataFrame:
    """Return each access policy's `missing` and `extra` (effect, action, resource) triples, compared as text."""

    def expand_statement(statement: Column) -> Column:
        def expand_action(action: Column) -> Column:
            return F.transform(
                statement["resources"],
                lambda name: make_struct(
                    effect=statement["effect"], action=action, resource=name
                ),
            )

        return F.flatten(F.transform(statement["actions"], expand_action))

    def label_difference(left: str, right: str, drift_type: str) -> Column:
        return F.transform(
            F.array_except(left, right),
            lambda triple: make_struct(triple=triple, drift=drift_type),
        )

    deployed = F.flatten(
        F.transform(
            F.filter("statements", lambda stmt: stmt["effect"].isNotNull()),
            expand_statement,
        )
    )
    differences = F.concat(
        label_difference("needed", "deployed", "missing"),
        label_difference("deployed", "needed", "extra"),
    )
    return (
        _with_statements(profiles.filter("bucket IS NOT NULL"), "access_policy")
        .withColumns({"needed": _required_permissions(), "deployed": deployed})
        .select(
            *PROFILE_KEY,
            F.inline(
                F.coalesce(
                    differences, F.array(make_struct(triple=None, drift="unreadable"))
                )
            )
        )
        .select(*PROFILE_KEY, "triple.*", "drift")
    )


def action_coverage(profiles: DataFrame) -> DataFrame:
    """Return a `verdict` for each action the service requires. Wildcards are honored, and Deny overrides Allow."""

    def has_matching_statement(effect: str) -> Column:
        def statement_matches(statement: Column) -> Column:
            action = ascii_lower("action")
            resource = F.col("resource")
            return (
                statement["effect"].eqNullSafe(effect)
                & F.exists(
                    statement["actions"],
                    lambda pattern: matches_wildcards(action, ascii_lower(pattern)),
                )
                & F.exists(
                    statement["resources"],
                    lambda pattern: matches_wildcards(resource, pattern),
                )
            )

        return F.exists("statements", statement_matches)

    verdict = (
        F.when(F.isnull("statements"), "unreadable")
        .when(has_matching_statement("Deny"), "denied")
        .when(has_matching_statement("Allow"), "allowed")
        .otherwise("not_allowed")
    )
    required = _with_statements(
        profiles.filter("bucket IS NOT NULL"), "access_policy"
    ).select("*", F.inline(_required_permissions()))
    return required.select(*PROFILE_KEY, "action", verdict.alias("verdict"))


def trust_findings(
    profiles: DataFrame,
    principal: str = SERVICE_PRINCIPAL,
    signer: str = SERVICE_SIGNER,
) -> DataFrame:
    """Return distinct (`code`, `value`) findings for each trust policy that is too permissive or too restrictive."""

    def tag_with_code(code: str, values: Column) -> Column:
        return F.transform(values, lambda value: make_struct(code=code, value=value))

    def unexpected_values(values: Column | str, expected: Column | str) -> Column:
        return F.array_except(values, F.array(F.lit(expected)))

    violations = F.concat(
        tag_with_code(
            "foreign_principal",
            unexpected_values(F.flatten("allowing.principals"), principal),
        ),
        tag_with_code(
            "missing_action",
            F.array_except(F.lit(list(TRUST_ACTIONS)), F.flatten("ours.actions")),
        ),
        tag_with_code(
            "wrong_external_id", unexpected_values("ours.external_id", F.col(ORG))
        ),
        tag_with_code("wrong_signer", unexpected_values("ours.signer", signer)),
    )
    return (
        _with_statements(profiles, "trust_policy")
        .withColumn(
            "allowing", F.filter("statements", lambda stmt: stmt["effect"] == "Allow")
        )
        .withColumn(
            "ours",
            F.filter(
                "allowing", lambda stmt: F.array_contains(stmt["principals"], principal)
            ),
        )
        .select(
            *PROFILE_KEY,
            F.inline(
                F.coalesce(
                    violations, F.array(make_struct(code="unreadable", value=None))
                )
            )
        )
    )
