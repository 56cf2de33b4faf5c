"""Plan which members to remove from and add to each managed role."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.memberships import (
    EMAIL_KEY,
    MEMBER_LISTS,
    declared_memberships,
    explode_memberships,
    member_entries,
    resolve_members,
)
from grantscope.catalog.validation import missing_attributes
from grantscope.findings import findings
from grantscope.functions.columns import as_set, flag, is_on_side
from grantscope.model import ADDRESS, DESIRED, MEMBERSHIP, RECORDED, ROLE_NAME
from grantscope.operators.changes import (
    build_change_columns,
    compute_diff,
    flag_key_presence,
)
from grantscope.operators.joins import (
    semi_join,
    anti_join,
    flag_matches,
    null_safe_join,
    union_by_name,
)
from grantscope.plans.plan import compute_next_state
from grantscope.session import materialize


def _filter_missing_role_name(membership_sets: DataFrame) -> DataFrame:
    return membership_sets.filter(is_on_side(DESIRED) & F.isnull("role_name"))


@dataclass(frozen=True)
class MembershipPlan:
    """Compares the desired and observed members of each declared role, resolving both by email in `directory`.

    A promotion is planned as a removal and an addition. A role that is only desired only gains members.
    A role that is only recorded loses its members but keeps its admins, unless `remove_admins` is set.

    A role is skipped entirely if it doesn't exist, has a null list, or lists an email as both admin and member.
    An unknown email also skips a role being updated, since a typo would otherwise remove the intended member.
    """

    membership_sets: DataFrame
    roles: DataFrame
    directory: DataFrame
    remove_admins: bool = False

    @cached_property
    def _people(self) -> DataFrame:
        """One row per managed role and email, with desired (`wants_*`) and observed (`has_*`) flags and any `skip` reason.

        Every role also has a row with a null email, so that roles without members are still validated.
        """
        desired = self.membership_sets.filter(
            is_on_side(DESIRED) & F.isnotnull("role_name")
        )
        recorded = self.membership_sets.filter(
            is_on_side(RECORDED) & F.isnotnull("role_name")
        )
        managed_roles = flag_key_presence(
            ROLE_NAME,
            desired=desired,
            recorded=anti_join(
                recorded, _filter_missing_role_name(self.membership_sets), ADDRESS
            ),
            null_list=desired.filter("admin_members IS NULL OR members IS NULL"),
        )
        managed_roles = null_safe_join(
            managed_roles,
            self.roles.selectExpr(*ROLE_NAME, "true AS in_catalog"),
            ROLE_NAME,
            "left",
        )
        managed_roles = managed_roles.withColumn("in_catalog", flag("in_catalog"))

        all_entries = union_by_name(
            explode_memberships(desired).withColumn("wanted", F.lit(True)),
            member_entries(semi_join(self.roles, recorded, ROLE_NAME)).withColumn(
                "wanted", F.lit(False)
            ),
            self.membership_sets.select(*ROLE_NAME),
        )
        flags_by_email = all_entries.groupBy(*ROLE_NAME, "email").agg(
            F.expr("count_if(wanted AND with_admin) > 0 AS wants_admin"),
            F.expr("count_if(wanted AND NOT with_admin) > 0 AS wants_member"),
            F.expr("count_if(NOT wanted AND with_admin) > 0 AS has_admin"),
            F.expr("count_if(NOT wanted AND NOT with_admin) > 0 AS has_member"),
        )
        in_scope_flags = {
            "has_admin": F.expr("has_admin AND recorded")
            & (F.col("desired") | self.remove_admins),
            "has_member": F.expr("has_member AND recorded"),
        }
        skip_reason_sql = """CASE WHEN NOT in_catalog THEN 'absent_role'
                       WHEN null_list THEN 'null_list'
                       WHEN wants_admin AND wants_member AND email IS NOT NULL THEN 'member_conflict'
                       WHEN unknown AND desired AND recorded THEN 'unknown_email' END"""
        return materialize(
            resolve_members(
                null_safe_join(flags_by_email, managed_roles, ROLE_NAME), self.directory
            )
            .withColumns(in_scope_flags)
            .withColumn(
                "unknown",
                F.expr(
                    "NOT resolved AND (wants_admin OR wants_member OR has_admin OR has_member)"
                ),
            )
            .withColumn("skip", F.expr(skip_reason_sql))
        )

    @cached_property
    def _skipped(self) -> DataFrame:
        return self._people.filter("skip IS NOT NULL")

    @cached_property
    def changes(self) -> DataFrame:
        unpivot_sql = "stack(2, true, wants_admin, has_admin, false, wants_member, has_member) AS (with_admin, wants, has)"
        eligible_members = anti_join(
            self._people.filter("resolved"), self._skipped, ROLE_NAME
        )
        # Each member id has only one email, so no deduplication is needed.
        changed_memberships = eligible_members.selectExpr(
            *ROLE_NAME, "member_id", unpivot_sql
        ).filter("wants != has")
        return changed_memberships.select(
            *MEMBERSHIP, *build_change_columns(F.col("wants"))
        )

    @cached_property
    def findings(self) -> DataFrame:
        sets_to_validate = self.membership_sets.filter(
            is_on_side(DESIRED) | (is_on_side(RECORDED) & F.isnull("role_name"))
        )
        finding_code = F.expr("if(in_catalog, 'skipped_role', skip)")
        finding_kwargs = {"kind": "membership", "subject": "role_name"}
        return union_by_name(
            missing_attributes(sets_to_validate, "membership"),
            findings(
                self._people.filter("unknown"),
                "unknown_email",
                value="email",
                **finding_kwargs
            ),
            findings(
                self._skipped,
                finding_code,
                value=F.nullif("skip", finding_code),
                **finding_kwargs
            ),
        ).distinct()

    @cached_property
    def state(self) -> DataFrame:
        declared = self._without_unknown_people(
            self.membership_sets.filter(is_on_side(DESIRED, RECORDED))
        )
        declared = flag_matches(declared, self._skipped, ROLE_NAME, "skipped")
        columns = self.membership_sets.columns
        return compute_next_state(
            declared,
            columns,
            identified=F.isnotnull("role_name"),
            held_back=F.col("skipped"),
        )

    def _without_unknown_people(self, df: DataFrame) -> DataFrame:
        """Remove unknown emails from desired rows, so that the state doesn't record members that could not be added.

        The set collected per address is bounded by the size of that address's own lists.
        """
        desired_entries = explode_memberships(
            self.membership_sets.filter(is_on_side(DESIRED))
        )
        unknown_emails = semi_join(
            desired_entries, self._people.filter("unknown"), EMAIL_KEY
        ).groupBy(*ADDRESS, "side")
        unknown_emails = unknown_emails.agg(F.collect_set("email").alias("left_out"))
        cleaned_lists = {
            name: F.coalesce(F.array_except(as_set(name), "left_out"), name)
            for name in MEMBER_LISTS.values()
        }
        return (
            null_safe_join(df, unknown_emails, [*ADDRESS, "side"], "left")
            .withColumns(cleaned_lists)
            .drop("left_out")
        )


def diff_memberships(membership_sets: DataFrame) -> DataFrame:
    """Return the changes from the recorded to the desired emails, without validating or reading the catalog."""
    recorded = declared_memberships(
        anti_join(membership_sets, _filter_missing_role_name(membership_sets), ADDRESS),
        RECORDED,
    )
    return compute_diff(
        declared_memberships(membership_sets, DESIRED),
        recorded,
        [*ROLE_NAME, "email", "with_admin"],
    )
