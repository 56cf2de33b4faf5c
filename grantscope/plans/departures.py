"""Plan the removal of departed members from their organization's roles and declared member lists."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.memberships import EMAIL_KEY, MEMBER_LISTS, explode_memberships
from grantscope.findings import findings
from grantscope.functions.columns import flag, is_on_side
from grantscope.model import ADDRESS, DESIRED, MEMBERSHIP, ORG, RECORDED, ROLE_NAME
from grantscope.operators.changes import build_change_columns
from grantscope.operators.joins import (
    semi_join,
    anti_join,
    flag_matches,
    null_safe_join,
    union_by_name,
)
from grantscope.session import materialize

_DECLARATION = (*ADDRESS, "side")


@dataclass(frozen=True)
class MemberDepartures:
    """Plans the removal of departed members: ids listed on a role but missing from the `members` directory.

    An email is stale if a role lists it for a departed member and it is not in the directory. If left in
    a declared list, it would block every update of that role. Other unknown emails may be typos and are
    kept. Organizations with no directory rows are skipped, so a failed export is not mistaken for departures.
    """

    roles: DataFrame
    members: DataFrame
    membership_sets: DataFrame

    @cached_property
    def _touched_roles(self) -> DataFrame:
        """Roles with a departed member, with entries split into `leaving` and `staying`, and a `keeps_admin` flag.

        The collected arrays are bounded by the size of the role's own member list.
        """
        roles_with_directory = semi_join(self.roles, self.members, [ORG])
        entries = roles_with_directory.select(
            *ROLE_NAME, F.posexplode("role_members").alias("pos", "entry")
        )
        entries = flag_matches(
            entries.select("*", "entry.member_id"),
            self.members,
            [ORG, "member_id"],
            "here",
        )
        is_departed = "member_id IS NOT NULL AND NOT here"
        member_lists = entries.groupBy(*ROLE_NAME).agg(
            F.expr(f"collect_list(entry) FILTER (WHERE {is_departed}) AS leaving"),
            F.expr(
                f"sort_array(collect_list((pos, entry)) FILTER (WHERE NOT ({is_departed}))).entry AS staying"
            ),
            F.expr("count_if(here AND entry.with_admin) > 0 AS keeps_admin"),
        )
        return materialize(member_lists.filter("size(leaving) > 0"))

    @cached_property
    def _leaving(self) -> DataFrame:
        entries = self._touched_roles.select(
            *ROLE_NAME, "keeps_admin", F.inline("leaving")
        )
        entries = entries.withColumn("with_admin", flag("with_admin"))
        return entries.withColumn(
            "last_admin", F.expr("with_admin AND NOT keeps_admin")
        )

    @cached_property
    def _stale(self) -> DataFrame:
        """The distinct entries of desired and recorded lists that have a stale email."""
        stale_emails = anti_join(
            self._leaving.filter("email IS NOT NULL"), self.members, EMAIL_KEY
        )
        declared = explode_memberships(
            self.membership_sets.filter(is_on_side(DESIRED, RECORDED))
        )
        return materialize(semi_join(declared, stale_emails, EMAIL_KEY).distinct())

    @property
    def removals(self) -> DataFrame:
        """Entries to remove per `side`: ids from roles, emails from addresses. `last_admin` means no admin remains."""
        observed = self._leaving.selectExpr(
            *MEMBERSHIP, "last_admin", "'observed' AS side"
        ).distinct()
        entries = union_by_name(
            observed, self._stale.withColumn("last_admin", F.lit(False))
        )
        return entries.select(
            ORG,
            "side",
            "address",
            "role_name",
            "member_id",
            "email",
            "with_admin",
            "last_admin",
        )

    @property
    def changes(self) -> DataFrame:
        """One removal per role and member. The service removes by id alone, dropping both admin and member entries."""
        departed_members = self._leaving.groupBy(*ROLE_NAME, "member_id").agg(
            F.max("with_admin").alias("with_admin")
        )
        return departed_members.select(*MEMBERSHIP, *build_change_columns(F.lit(False)))

    @property
    def findings(self) -> DataFrame:
        """One finding per skipped organization, and one per departed admin of a role left without admins."""
        organizations = union_by_name(
            self.roles, self.membership_sets.filter(is_on_side(DESIRED, RECORDED))
        ).select(ORG)
        skipped_orgs = anti_join(organizations.distinct(), self.members, [ORG])
        last_admins = self._leaving.filter("last_admin")
        return union_by_name(
            findings(skipped_orgs, "no_directory", kind="organization", subject=ORG),
            findings(
                last_admins,
                "last_admin",
                kind="role",
                subject="role_name",
                value="member_id",
            ).distinct(),
        )

    @property
    def next_roles(self) -> DataFrame:
        """All roles with departed members removed. The remaining entries and their order are preserved."""
        joined_roles = null_safe_join(
            self.roles,
            self._touched_roles.select(*ROLE_NAME, "staying"),
            ROLE_NAME,
            "left",
        )
        return joined_roles.withColumn(
            "role_members", F.coalesce("staying", "role_members")
        ).drop("staying")

    @property
    def next_membership_sets(self) -> DataFrame:
        """The deduplicated membership sets of all sides, with stale emails removed. Null lists stay null."""
        stale_emails = self._stale.groupBy(*_DECLARATION).agg(
            F.collect_set("email").alias("stale")
        )
        cleaned_lists = {
            name: F.coalesce(F.array_except(name, "stale"), name)
            for name in MEMBER_LISTS.values()
        }
        return (
            null_safe_join(
                self.membership_sets.distinct(), stale_emails, _DECLARATION, "left"
            )
            .withColumns(cleaned_lists)
            .drop("stale")
        )
