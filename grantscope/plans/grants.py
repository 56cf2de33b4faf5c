"""Plan which database and warehouse grants to revoke and add."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.audit import masks
from grantscope.catalog.grants import (
    comparable_grant_sets,
    explode_grants,
    has_complete_key,
    normalize_grant_keys,
    observed_grants,
)
from grantscope.catalog.upgrade import unresolved_grant_findings
from grantscope.catalog.validation import (
    Vocabulary,
    has_invalid_privileges,
    missing_attributes,
    validate_privileges,
)
from grantscope.findings import findings
from grantscope.functions.columns import grant_id, grants_kind, is_on_side
from grantscope.model import (
    ADDRESS,
    DESIRED,
    ENFORCED_PRIVILEGES,
    GRANT,
    GRANT_KEY,
    LEGACY,
    RECORDED,
)
from grantscope.operators.changes import build_change_columns
from grantscope.operators.joins import (
    sparse_anti_join,
    sparse_left_join,
    bloom_semi_join,
    union_by_name,
)
from grantscope.operators.sets import explode_lists
from grantscope.plans.plan import compute_next_state
from grantscope.session import materialize

OBSERVED = "observed"

_SCOPED_ADDRESS = (*ADDRESS, "scope")
_SCOPED_KEY = (*GRANT_KEY, "scope")


def _aggregate_by_grant_key(
    *dfs: DataFrame, sides: tuple[str, ...], flags: tuple[str, ...] = ()
) -> DataFrame:
    """Union the DataFrames and aggregate by grant key, in a single shuffle of partially aggregated rows.

    Each of `sides` becomes a column with that side's set of (privilege, with_grant), whose size is bounded
    by the privilege vocabulary. Each of `flags` becomes a column that is true if any row has the flag set.
    """
    side_aggs = [
        f"collect_set(struct(privilege, with_grant)) FILTER (WHERE side = '{side}') AS {side}"
        for side in sides
    ]
    flag_aggs = [f"count_if({name}) > 0 AS {name}" for name in flags]
    return (
        union_by_name(*dfs).groupBy(*GRANT_KEY).agg(*map(F.expr, side_aggs + flag_aggs))
    )


def _flag_grant_keys(grant_sets: DataFrame, flag_name: str) -> DataFrame:
    return grant_sets.selectExpr(*GRANT_KEY, f"true AS {flag_name}")


def _get_observed_side(role_grants: DataFrame) -> DataFrame:
    return observed_grants(role_grants).withColumn("side", F.lit(OBSERVED))


@dataclass(frozen=True)
class GrantPlan:
    """Compares the desired and observed grants of each declared key.

    The plan is authoritative for recorded keys, where it revokes any grant that is not desired. It is
    additive for keys that are only desired, and ignores undeclared keys. `legacy` is the result of
    `backfill_grant_ids`, whose resolved rows count as recorded.

    To keep a configuration error from revoking grants, two cases are skipped: a key for which any address
    desires an invalid privilege, and an address whose desired row is missing an id.

    Only grants on recorded keys affect the changes, so a Bloom filter drops the others at scan time.
    The declared rows are materialized once and shared by all three outputs, unless `changes_only` is set.
    """

    grant_sets: DataFrame
    role_grants: DataFrame
    legacy: DataFrame | None = None
    vocabulary: Vocabulary = field(default_factory=lambda: ENFORCED_PRIVILEGES)
    changes_only: bool = False

    @cached_property
    def _declared(self) -> DataFrame:
        """Declared rows from all sides, with an `invalid` flag and backfilled legacy ids."""
        declared = normalize_grant_keys(
            self.grant_sets.filter(is_on_side(DESIRED, RECORDED))
        )
        declared = (
            declared
            if self.legacy is None
            else declared.unionByName(self.legacy.drop("resolved"))
        )
        declared = declared.withColumn(
            "invalid", has_invalid_privileges(self.vocabulary)
        )
        return declared if self.changes_only else materialize(declared)

    @cached_property
    def _desired(self) -> DataFrame:
        return self._declared.filter(is_on_side(DESIRED))

    @cached_property
    def _invalid(self) -> DataFrame:
        return self._desired.filter(has_complete_key() & F.col("invalid"))

    @cached_property
    def _judged(self) -> DataFrame:
        """Declared rows from all sides, with a `skipped` flag on keys that have an invalid desired privilege."""
        skipped_keys = self._invalid.selectExpr(
            *_SCOPED_KEY, "true AS skipped"
        ).distinct()
        return sparse_left_join(self._declared, skipped_keys, _SCOPED_KEY).fillna(
            {"skipped": False}
        )

    @cached_property
    def _recorded(self) -> DataFrame:
        return self._declared.filter(~is_on_side(DESIRED) & has_complete_key())

    def _compared(self, role_grants: DataFrame) -> DataFrame:
        """Return each key's `desired` and `observed` bitmasks, and the `bits` that the plan sets or clears."""
        grants = union_by_name(
            explode_grants(self._desired.filter(has_complete_key())),
            _get_observed_side(role_grants),
        )
        incomplete = self._desired.filter(~has_complete_key())
        managed_keys = _flag_grant_keys(
            sparse_anti_join(self._recorded, incomplete, _SCOPED_ADDRESS), "managed"
        )
        # Bitmasks are aggregated in place before the shuffle, whereas sets would have to be sorted and copied.
        bitmasks = union_by_name(
            masks.with_privilege_bit(grants),
            managed_keys,
            _flag_grant_keys(self._invalid, "skipped"),
        )
        bitmasks = bitmasks.groupBy(*GRANT_KEY, "other_privilege").agg(
            *(
                F.expr(f"bit_or(if(side = '{side}', bit, 0)) AS {side}")
                for side in (DESIRED, OBSERVED)
            ),
            *(
                F.expr(f"count({name}) > 0 AS {name}")
                for name in ("managed", "skipped")
            ),
        )
        key_window = f"OVER (PARTITION BY {', '.join(GRANT_KEY)})"
        bits_sql = f"if(max(skipped) {key_window}, 0, desired ^ if(max(managed) {key_window}, observed, 0)) AS bits"
        return bitmasks.selectExpr("*", bits_sql)

    @cached_property
    def changes(self) -> DataFrame:
        compared = self._compared(
            bloom_semi_join(self.role_grants, self._recorded, GRANT_KEY)
        )
        return masks.explode_bits(compared.filter("bits != 0")).select(
            *GRANT, *build_change_columns(masks.has_bit(DESIRED))
        )

    @cached_property
    def applied(self) -> DataFrame:
        """The distinct grants after applying the plan, computed without building `changes`.

        The grants are scanned once and shuffled as one bitmask per key.
        """
        applied_bits = F.expr("(observed & ~bits) | (desired & bits)")
        return masks.explode_bits(
            self._compared(self.role_grants).withColumn("bits", applied_bits)
        ).select(*GRANT)

    @cached_property
    def findings(self) -> DataFrame:
        skipped = self._judged.filter("skipped")
        return union_by_name(
            missing_attributes(
                self._declared.filter(
                    is_on_side(DESIRED, RECORDED) & ~has_complete_key()
                ),
                grants_kind(),
            ),
            validate_privileges(self._desired.filter("invalid"), self.vocabulary),
            findings(skipped, "skipped_key", kind=grants_kind(), value=grant_id()),
            unresolved_grant_findings(self._declared.filter(is_on_side(LEGACY))),
        ).distinct()

    @cached_property
    def state(self) -> DataFrame:
        return compute_next_state(
            self._judged,
            self.grant_sets.columns,
            identified=has_complete_key(),
            held_back=F.col("skipped"),
        )


def diff_grants(grant_sets: DataFrame) -> DataFrame:
    """Return the changes from the recorded to the desired grants, without validating or reading the catalog."""
    side_flags = explode_grants(comparable_grant_sets(grant_sets)).groupBy(*GRANT)
    side_flags = side_flags.agg(
        F.max(is_on_side(DESIRED)).alias(DESIRED),
        F.max(is_on_side(RECORDED)).alias(RECORDED),
    )
    return side_flags.filter("desired != recorded").select(
        *GRANT, *build_change_columns(F.col(DESIRED))
    )


def compute_three_way_drift(grant_sets: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Return the grants on declared keys that differ between desired, recorded and observed, with their drift `state`."""
    declared = comparable_grant_sets(grant_sets)
    grants_by_key = _aggregate_by_grant_key(
        explode_grants(declared),
        _get_observed_side(role_grants),
        _flag_grant_keys(declared, "managed"),
        sides=(DESIRED, RECORDED, OBSERVED),
        flags=("managed",),
    )
    sql_by_state = {
        "pending_add": "array_except(desired, concat(recorded, observed))",
        "already_added": "array_except(array_intersect(desired, observed), recorded)",
        "revoked_by_hand": "array_except(array_intersect(desired, recorded), observed)",
        "pending_remove": "array_except(array_intersect(recorded, observed), desired)",
        "already_removed": "array_except(recorded, concat(desired, observed))",
        "granted_by_hand": "array_except(observed, concat(desired, recorded))",
    }
    grants_by_state = {state: F.expr(sql) for state, sql in sql_by_state.items()}
    return explode_lists(
        grants_by_key.filter("managed"), grants_by_state, "state", "grant"
    ).select(*GRANT_KEY, "grant.*", "state")
