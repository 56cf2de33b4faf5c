"""Reconstruct history from repeated polls. Responses are ordered by fetch time, not arrival time."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.catalog.memberships import observed_memberships
from grantscope.functions.columns import evaluate_once
from grantscope.functions.json import read_json
from grantscope.model import ORG, POLL_ORDER, ROLE_ID, ROLE_NAME
from grantscope.operators.joins import union_by_name
from grantscope.operators.ordering import in_sequence
from grantscope.operators.sets import explode_lists
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize
from grantscope.sources import scans
from grantscope.sources.responses import (
    GONE,
    GOOD,
    classify,
    parse_documents,
    latest,
    filter_by_kind,
    filter_by_verdict,
)
from grantscope.sources.schemas import BODY_SCHEMAS

LISTING_KEY = (ORG, "target")
LISTED_GRANT_SCHEMA = "struct<role_id: string, privilege: string, with_grant: boolean>"


def sequence_by_poll_order(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame | None,
    carry_columns: Sequence[str] = (),
) -> DataFrame:
    """Apply `in_sequence` ordered by fetch time, then arrival. Keys in `hot_keys` are sorted in one-minute buckets."""
    return in_sequence(
        df,
        keys,
        POLL_ORDER,
        hot=hot_keys,
        stretch=F.expr("unix_seconds(fetched_at) DIV 60"),
        carry=carry_columns,
    )


def grant_listings(responses: DataFrame) -> DataFrame:
    """Return the GOOD and GONE grants responses with the `grants` each one lists. A 404 has no grants.

    Each grant is a JSON string that `typed_grant` can parse. Spark's set operations hash strings but compare
    structs pairwise, which would be quadratic on a long listing.
    """
    listings = filter_by_verdict(
        classify(filter_by_kind(responses, "grants")), GOOD, GONE
    )
    grants = F.transform(
        scans.extract_complete_grants(read_json("body", BODY_SCHEMAS["grants"])),
        lambda grant: F.to_json(grant),
    )
    return listings.select(
        *LISTING_KEY, *POLL_ORDER, F.coalesce(grants, F.array()).alias("grants")
    )


def typed_grant(text: Column | str) -> Column:
    """Parse one grant from `grant_listings` into a (role_id, privilege, with_grant) struct."""
    return F.from_json(text, LISTED_GRANT_SCHEMA)


def grant_history(responses: DataFrame) -> DataFrame:
    """Return one row per grant and validity period, a run of consecutive listings that contain the grant.

    Consecutive listings are diffed as sets, so only add and remove events produce rows, rather than every
    observation. The events alternate, so they can be paired into periods.
    """
    hot_keys = find_hot_keys(filter_by_kind(responses, "grants"), LISTING_KEY)
    polls = sequence_by_poll_order(
        grant_listings(responses).distinct(), LISTING_KEY, hot_keys, ["grants"]
    )
    diffs = {
        True: F.array_except("grants", F.coalesce("previous.grants", F.array())),
        False: F.array_except("previous.grants", "grants"),
    }
    events = explode_lists(polls, diffs, "appears", "text").withColumn(
        "grant", evaluate_once(typed_grant("text"))
    )
    events = events.selectExpr(
        *LISTING_KEY,
        *POLL_ORDER,
        "grant.*",
        "appears",
        "length - position + 1 AS polls_left",
    )
    grant_keys = [*LISTING_KEY, "role_id", "privilege", "with_grant"]
    periods = sequence_by_poll_order(events, grant_keys, hot_keys).groupBy(
        *grant_keys, F.expr("(position + 1) DIV 2").alias("period")
    )
    return periods.agg(
        F.expr("max(seq) FILTER (WHERE appears)").alias("first_seq"),
        F.expr("max(fetched_at) FILTER (WHERE appears)").alias("valid_from"),
        F.expr("max(fetched_at) FILTER (WHERE NOT appears)").alias("valid_to"),
        F.expr("sum(if(appears, polls_left, -polls_left))").alias("sightings"),
    ).drop("period")


def memberships_as_of(
    responses: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return each role's members as last observed at or before each timestamp. Naive timestamps are treated as UTC."""
    as_of_times = sorted(
        {ts if ts.tzinfo else ts.replace(tzinfo=UTC) for ts in timestamps}
    )
    if not as_of_times:
        raise ValueError("at least one instant is needed")
    role_responses = filter_by_verdict(
        classify(
            filter_by_kind(responses, "role").filter(
                F.col("fetched_at") <= as_of_times[-1]
            )
        ),
        GOOD,
        GONE,
    )
    candidates = role_responses.withColumn(
        "as_of", F.explode(F.lit(as_of_times))
    ).filter("fetched_at <= as_of")
    latest_documents = parse_documents(
        latest(candidates, ["as_of", *LISTING_KEY]), "role"
    )
    return (
        observed_memberships(scans.roles(latest_documents, "as_of", "fetched_at"))
        .groupBy("as_of", *ROLE_NAME, "member_id")
        .agg(
            F.max("with_admin").alias("with_admin"),
            F.max("fetched_at").alias("seen_at"),
        )
    )


def role_identity_changes(responses: DataFrame) -> DataFrame:
    """Find the polls in which a role id has a new name (renamed) or a role name has a new id (recreated)."""
    observations = scans.roles(
        parse_documents(classify(responses), "role"), *POLL_ORDER
    ).drop("children", "role_members")
    observations = materialize(observations.filter("role_id IS NOT NULL").distinct())

    def detect_changes(
        event: str, keys: Sequence[str], tracked_column: str
    ) -> DataFrame:
        polls = sequence_by_poll_order(
            observations, keys, find_hot_keys(observations, keys), [tracked_column]
        )
        return polls.filter(
            f"previous.{tracked_column} != {tracked_column}"
        ).selectExpr(
            ORG,
            "seq",
            f"'{event}' AS event",
            "fetched_at",
            "role_id",
            "role_name",
            f"previous.{tracked_column} AS previous_value",
        )

    return union_by_name(
        detect_changes("renamed", ROLE_ID, "role_name"),
        detect_changes("recreated", ROLE_NAME, "role_id"),
    )
