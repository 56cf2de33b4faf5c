"""Role memberships in flat form (one row per member and admin flag) and nested form (two e-mail sets per role)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.functions.columns import as_set, flag, is_on_side
from grantscope.functions.text import ascii_lower
from grantscope.model import DESIRED, ORG, ROLE_NAME
from grantscope.operators.joins import anti_join, null_safe_join
from grantscope.operators.ordering import first_per_key
from grantscope.operators.sets import explode_lists
from grantscope.operators.similarity import find_similar_texts
from grantscope.session import materialize

# Maps each with_admin value to the array column that holds its e-mails.
MEMBER_LISTS = {True: "admin_members", False: "members"}

EMAIL_KEY = (ORG, "email")


def member_entries(roles: DataFrame) -> DataFrame:
    """Explode role_members into `member_id`, `email` and `with_admin`, keeping the other role columns except children."""
    entries = roles.select("*", F.inline("role_members")).drop(
        "role_members", "children"
    )
    return entries.withColumn("with_admin", flag("with_admin"))


def observed_memberships(roles: DataFrame) -> DataFrame:
    """Return the member entries with a non-null `member_id`. Duplicates are kept."""
    return member_entries(roles).filter("member_id IS NOT NULL")


def explode_memberships(membership_sets: DataFrame) -> DataFrame:
    """Explode both member lists into `email` and `with_admin` rows. Nulls and duplicates are kept."""
    return explode_lists(membership_sets, MEMBER_LISTS, "with_admin", "email").drop(
        *MEMBER_LISTS.values()
    )


def declared_memberships(membership_sets: DataFrame, *sides: str) -> DataFrame:
    """Return (side, role_name, email, with_admin) for the given sides, dropping null roles and e-mails but not duplicates."""
    entries = explode_memberships(membership_sets.filter(is_on_side(*sides))).dropna(
        subset=["role_name", "email"]
    )
    return entries.select(ORG, "side", "role_name", "email", "with_admin")


def collect_memberships(roles: DataFrame) -> DataFrame:
    """Return one row per role with its sorted admin and member e-mails. The lists are already nested, so there is no shuffle."""

    def extract_emails(with_admin: bool) -> Column:
        return as_set(
            F.filter(
                "role_members", lambda entry: flag(entry["with_admin"]) == with_admin
            )["email"]
        )

    return roles.select(
        *ROLE_NAME,
        *(
            extract_emails(is_admin).alias(name)
            for is_admin, name in MEMBER_LISTS.items()
        )
    )


def member_directory(members: DataFrame) -> DataFrame:
    """Deduplicate members by organization and e-mail, keeping the last listed `member_id` and the row count as `listings`."""
    return (
        members.filter("email IS NOT NULL")
        .groupBy(*EMAIL_KEY)
        .agg(
            F.max_by("member_id", "pos").alias("member_id"),
            F.count("*").alias("listings"),
        )
    )


def resolve_members(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up the `member_id` for each row's `email` and add a `resolved` flag."""
    joined = null_safe_join(
        df, directory.select(*EMAIL_KEY, "member_id"), EMAIL_KEY, "left"
    )
    return joined.withColumn("resolved", F.isnotnull("member_id"))


def suggest_emails(membership_sets: DataFrame, members: DataFrame) -> DataFrame:
    """Return each desired e-mail missing from the directory with the closest `suggestion` within edit distance 2, if any.

    Surrounding spaces and ASCII case are ignored. Ties are broken by the smallest directory e-mail.
    """
    normalized_email = ascii_lower(F.trim("email"))
    desired_emails = (
        explode_memberships(membership_sets.filter(is_on_side(DESIRED)))
        .select(*EMAIL_KEY)
        .dropna()
        .distinct()
    )
    unmatched = materialize(
        anti_join(desired_emails, members, EMAIL_KEY).withColumn(
            "probe", normalized_email
        )
    )
    known_emails = members.filter("email IS NOT NULL").withColumn(
        "entry", normalized_email
    )
    canonical_emails = known_emails.groupBy(ORG, "entry").agg(
        F.min("email").alias("suggestion")
    )

    candidates = null_safe_join(
        find_similar_texts(unmatched, known_emails, [ORG]),
        canonical_emails,
        [ORG, "entry"],
    )
    best_matches = first_per_key(candidates, [ORG, "probe"], ["distance", "suggestion"])
    return null_safe_join(unmatched, best_matches, [ORG, "probe"], "left").select(
        *EMAIL_KEY, "suggestion", "distance"
    )
