"""Reconstruct access history by replaying polled roles, credentials and grants over the catalog snapshot.

Each response is valid until the next one for the same object, and the snapshot is valid until the first.
Object states are split into individual facts with validity periods. Inheritance and access are then
computed with temporal joins that intersect those periods.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.audit import masks
from grantscope.findings import findings
from grantscope.functions.columns import evaluate_once
from grantscope.functions.json import read_json
from grantscope.model import (
    CREDENTIAL_KINDS,
    GRANT_TARGET,
    ORG,
    PRINCIPAL,
    ROLE_ID,
    ROLE_NAME,
)
from grantscope.operators.components import find_strongly_connected_components
from grantscope.operators.joins import (
    CELL,
    JoinGrouping,
    colocate_by_key,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import in_sequence
from grantscope.operators.periods import (
    EARLIEST,
    LATEST,
    PERIOD_COLUMNS,
    period_as_timestamps,
    filter_always_valid,
    temporal_join,
    compute_temporal_reachability,
    merge_periods,
)
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize, materialize_all, materialize_table
from grantscope.sources import scans
from grantscope.sources.responses import (
    GONE,
    GOOD,
    MALFORMED,
    classify,
    parse_documents,
    filter_by_kind,
    get_quarantined_responses,
    filter_by_verdict,
)
from grantscope.sources.schemas import BODY_SCHEMAS, CREDENTIAL_BODY_SCHEMA

_MICROS_PER_MINUTE = 60_000_000
# Estimated number of per-privilege period boundaries sorted for each mask. Only affects task sizing.
_STEPS_PER_MASK = 4


def access_responses(responses: DataFrame) -> DataFrame:
    """Classify the access-related responses. `missing` names the absent attribute that prevents replay, if any."""
    classified = classify(
        filter_by_kind(responses, "role", "grants", *CREDENTIAL_KINDS)
    )
    missing_attribute = (
        F.when(F.col("verdict") == MALFORMED, None)
        .when(
            F.col("kind") == "grants", F.when(F.isnull("warehouse_id"), "warehouse_id")
        )
        .when(F.col("verdict") == GONE, None)
        .when(
            F.col("kind") == "role",
            F.when(read_json("body", BODY_SCHEMAS["role"])["id"].isNull(), "id"),
        )
        .when(read_json("body", CREDENTIAL_BODY_SCHEMA)["role_id"].isNull(), "role_id")
    )
    return filter_by_verdict(classified, GOOD, GONE, MALFORMED).withColumn(
        "missing", evaluate_once(missing_attribute)
    )


def replay_findings(responses: DataFrame) -> DataFrame:
    """Return a finding for each malformed or skipped row of `access_responses`, with its `seq` as the value."""
    skipped = responses.filter("missing IS NOT NULL")
    return union_by_name(
        scans.malformed_findings(get_quarantined_responses(responses)),
        findings(
            skipped,
            "skipped_response",
            subject="target",
            attribute=F.col("missing"),
            value="seq",
        ),
    ).distinct()


def _responses_with_validity(responses: DataFrame) -> DataFrame:
    """Return the replayable responses, each with the period during which it was the latest for its object."""
    replayable = (
        filter_by_verdict(responses, GOOD, GONE)
        .filter("missing IS NULL")
        .selectExpr(
            "*",
            # Both credential kinds share one id namespace, while grant targets are unique only within a warehouse.
            "CASE kind WHEN 'role' THEN kind WHEN 'grants' THEN 'grants/' || warehouse_id ELSE 'credential' END AS space",
            "-unix_micros(fetched_at) AS age",
            "~seq AS wait",
        )
    )
    object_key = [ORG, "space", "target"]
    hot_keys = find_hot_keys(replayable, object_key)
    minute_bucket = F.expr(f"age DIV {_MICROS_PER_MINUTE}")
    newest_first = in_sequence(
        replayable, object_key, ["age", "wait"], hot=hot_keys, stretch=minute_bucket
    )
    periods = newest_first.selectExpr(
        *responses.columns, "-age AS since", f"coalesce(-previous.age, {LATEST}) until"
    )
    return periods.filter("since < until")


def _build_state_history(
    snapshot: DataFrame, responses: DataFrame, polled: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Union the snapshot rows, each valid until its object's first response, with the `polled` rows."""
    first_response_times = responses.groupBy(*key).agg(F.min("since").alias("until"))
    initial = null_safe_join(snapshot, first_response_times, key, "left")
    return union_by_name(
        initial.withColumns(
            {"since": F.lit(EARLIEST), "until": F.coalesce("until", F.lit(LATEST))}
        ),
        polled,
    )


def _merge_intervals_by_principal(df: DataFrame) -> DataFrame:
    """Apply `merge_periods` to per-principal facts, using a single shuffle of the unaggregated rows."""
    return merge_periods(colocate_by_key(materialize(df), [ORG], PRINCIPAL)).drop(CELL)


@dataclass(frozen=True)
class Timeline:
    """The facts that determine access, each with its merged validity periods."""

    role_ids: DataFrame
    edges: DataFrame
    members: DataFrame
    credentials: DataFrame
    grants: DataFrame

    @classmethod
    def of(
        cls,
        roles: DataFrame,
        credentials: DataFrame,
        role_grants: DataFrame,
        responses: DataFrame,
    ) -> "Timeline":
        """Replay the output of `access_responses` over the snapshot. `responses` is read more than once."""
        replayable = materialize(_responses_with_validity(responses))

        role_responses = filter_by_kind(replayable, "role").withColumn(
            "role_name", F.col("target")
        )
        roles = _build_state_history(
            roles,
            role_responses,
            scans.roles(parse_documents(replayable, "role"), *PERIOD_COLUMNS),
            ROLE_NAME,
        )

        credential_responses = filter_by_kind(replayable, *CREDENTIAL_KINDS).withColumn(
            "credential_id", F.col("target")
        )
        polled = scans.credentials(
            parse_documents(replayable, *CREDENTIAL_KINDS), *PERIOD_COLUMNS
        )
        credentials = _build_state_history(
            credentials, credential_responses, polled, [ORG, "credential_id"]
        )

        grant_responses = scans.with_grant_target(filter_by_kind(replayable, "grants"))
        exploded_grants = F.inline(scans.extract_complete_grants("document.grants"))
        polled = parse_documents(grant_responses, "grants").select(
            *GRANT_TARGET, *PERIOD_COLUMNS, exploded_grants
        )
        grants = materialize(
            _build_state_history(role_grants, grant_responses, polled, GRANT_TARGET)
        )
        grants = masks.pack_masks(
            colocate_by_key(grants, GRANT_TARGET, ["role_id"]),
            by=[CELL, *PERIOD_COLUMNS],
        )

        def extract_facts(history: DataFrame, *exprs: str) -> DataFrame:
            return merge_periods(
                history.selectExpr(ORG, *exprs, *PERIOD_COLUMNS).dropna()
            )

        member_exprs = (
            "'member' AS principal_kind",
            "explode(role_members.member_id) AS principal_id",
        )
        members = roles.selectExpr(*ROLE_NAME, *member_exprs, *PERIOD_COLUMNS).dropna()
        return cls(
            *materialize_all(
                extract_facts(roles, "role_name", "role_id"),
                extract_facts(
                    roles, "role_name AS source", "explode(children) AS target"
                ),
                _merge_intervals_by_principal(members),
                extract_facts(
                    credentials,
                    "role_id",
                    "'credential' AS principal_kind",
                    "credential_id AS principal_id",
                ),
                merge_periods(grants).drop(CELL),
            )
        )

    def held_roles(self) -> DataFrame:
        """Return when each principal held each `role_id`. Permanent role cycles are traversed as a single node."""
        components = materialize_table(
            find_strongly_connected_components(filter_always_valid(self.edges)).drop(
                "size"
            )
        )

        def collapse_cycles(df: DataFrame, column: str = "role_name") -> DataFrame:
            joined = null_safe_join(
                df, components.withColumnRenamed("node", column), [ORG, column], "left"
            )
            return joined.withColumn(column, F.coalesce("component", column)).drop(
                "component"
            )

        paths = compute_temporal_reachability(
            collapse_cycles(collapse_cycles(self.edges, "source"), "target")
        ).withColumnRenamed("target", "role_name")
        credential_roles = temporal_join(self.credentials, self.role_ids, ROLE_ID).drop(
            "role_id"
        )
        assigned = materialize(
            collapse_cycles(union_by_name(self.members, credential_roles))
        )
        inherited = (
            temporal_join(assigned, paths, ROLE_NAME)
            .drop("role_name")
            .withColumnRenamed("source", "role_name")
        )
        held = materialize(
            _merge_intervals_by_principal(union_by_name(assigned, inherited))
        )
        return temporal_join(held, collapse_cycles(self.role_ids), ROLE_NAME).drop(
            "role_name"
        )

    def access(self) -> DataFrame:
        """Return one row per principal, permission and maximal period with a constant `with_grant`.

        `valid_from` is null if the access existed in the snapshot, and `valid_to` is null if it is still
        active. A change in the role path that provides the access does not end a period.
        """
        grouping = JoinGrouping(
            PRINCIPAL, ["warehouse_id", "database_id"], _STEPS_PER_MASK
        )
        # All later steps reuse this join's partitioning by cell, so the per-principal access rows are never shuffled.
        principal_grants = temporal_join(
            materialize(self.held_roles()), self.grants, ROLE_ID, grouping
        )
        combined_masks = principal_grants.groupBy(
            CELL, *PRINCIPAL, *masks.MASK_TARGET_KEY, *PERIOD_COLUMNS
        ).agg(F.bit_or("bits").alias("bits"))
        periods = merge_periods(
            masks.unpack_masks(combined_masks, [CELL, *PRINCIPAL, *PERIOD_COLUMNS]),
            "with_grant",
        ).drop(CELL)
        return periods.select(
            *periods.drop(*PERIOD_COLUMNS).columns, *period_as_timestamps()
        )
