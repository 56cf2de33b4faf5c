"""Access monitors for grant changes, drift from the desired state, and admin promotions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.audit.history import (
    LISTED_GRANT_SCHEMA,
    LISTING_KEY,
    grant_listings,
    sequence_by_poll_order,
    typed_grant,
)
from grantscope.catalog.grants import complete_grant_sets, explode_grants
from grantscope.catalog.memberships import observed_memberships
from grantscope.model import ADD, DESIRED, POLL_ORDER, REMOVE, ROLE_NAME
from grantscope.operators.changes import flag_key_presence
from grantscope.operators.joins import (
    fan_out,
    semi_join,
    anti_join,
    null_safe_join,
    union_by_name,
)
from grantscope.operators.ordering import first_per_key
from grantscope.operators.sets import explode_lists
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize
from grantscope.sources import scans
from grantscope.sources.responses import classify, parse_documents, latest
from grantscope.streaming.store import StoredTable, StreamStore

_RESPONSE_COLUMNS = (*LISTING_KEY, "seq", "fetched_at")
_RESPONSE_SCHEMA = (
    "organization_id string, target string, seq bigint, fetched_at timestamp"
)
_ROLE_MEMBER = (*ROLE_NAME, "member_id")


def _fetched_since_earliest(rows: DataFrame) -> Column:
    """Build a filter for `fetched_at` at or after its minimum in `rows`. Using a literal lets scans skip files."""
    min_micros = rows.agg(F.unix_micros(F.min("fetched_at"))).first()[0]
    return F.col("fetched_at") >= F.timestamp_micros(F.lit(min_micros).cast("long"))


def _keep_latest_comparison(rows: DataFrame) -> DataFrame:
    """Keep each response's comparison with its latest predecessor, since late data can only add a closer one."""
    return first_per_key(rows, POLL_ORDER, [F.desc("compared_with")])


class GrantChanges:
    """Diffs each grant listing against the previous one to build a change feed.

    A late-arriving listing is diffed against its predecessor, and its successor's diff is recomputed. The feed
    holds one row per response, so that a correction replaces all of that response's changes at once.

    A batch reads each target's latest listing, plus only the history fetched at or after the batch's
    earliest response. The feed rows in that range identify the listings immediately preceding it.
    """

    needs_distinct = False
    tables = {
        "listings": StoredTable(f"{_RESPONSE_SCHEMA}, grants array<string>"),
        "newest": StoredTable(
            f"{_RESPONSE_SCHEMA}, grants array<string>",
            lambda rows: latest(rows, LISTING_KEY),
        ),
        "feed": StoredTable(
            f"""{_RESPONSE_SCHEMA}, compared_with struct<fetched_at: timestamp, seq: bigint>,
            added array<{LISTED_GRANT_SCHEMA}>, removed array<{LISTED_GRANT_SCHEMA}>""",
            _keep_latest_comparison,
        ),
    }

    def prepare(self, responses: DataFrame) -> DataFrame:
        return grant_listings(responses)

    def update(self, batch: DataFrame, store: StreamStore) -> dict[str, DataFrame]:
        history = store.read("listings")
        batch = materialize(batch.distinct())
        latest_listings = materialize(
            semi_join(store.read("newest"), batch, LISTING_KEY)
        )
        time_filter = _fetched_since_earliest(batch)
        predecessors = (
            store.read("feed")
            .filter(time_filter)
            .select(*LISTING_KEY, "compared_with.*")
        )
        known_responses = semi_join(
            union_by_name(
                latest_listings, history.filter(time_filter), predecessors
            ).select(*_RESPONSE_COLUMNS),
            batch,
            LISTING_KEY,
        )
        timeline = materialize(
            flag_key_presence(_RESPONSE_COLUMNS, in_batch=batch, known=known_responses)
        )
        sequenced = sequence_by_poll_order(
            timeline, LISTING_KEY, find_hot_keys(timeline, LISTING_KEY), ["known"]
        )
        pairs = sequenced.filter(
            "previous IS NOT NULL AND NOT (known AND previous.known)"
        )
        pairs = materialize(
            pairs.select(
                *_RESPONSE_COLUMNS,
                F.col("previous").dropFields("known").alias("compared_with"),
            )
        )

        new_listings = null_safe_join(
            batch,
            timeline.filter("in_batch AND known").select("seq"),
            ["seq"],
            "left_anti",
        )
        loaded_listings = union_by_name(new_listings, latest_listings)
        lookup_keys = anti_join(
            union_by_name(pairs.select(*POLL_ORDER), pairs.select("compared_with.*")),
            loaded_listings,
            ["seq"],
        )
        grants = union_by_name(
            loaded_listings,
            semi_join(
                history.filter(_fetched_since_earliest(lookup_keys)),
                lookup_keys,
                ["seq"],
            ),
        ).select("seq", "grants")
        previous_grants = grants.withColumnsRenamed(
            {"seq": "seq_before", "grants": "grants_before"}
        )
        pairs = null_safe_join(
            pairs.withColumn("seq_before", F.col("compared_with.seq")), grants, ["seq"]
        )
        feed = null_safe_join(pairs, previous_grants, ["seq_before"]).select(
            *_RESPONSE_COLUMNS,
            "compared_with",
            F.transform(F.array_except("grants", "grants_before"), typed_grant).alias(
                "added"
            ),
            F.transform(F.array_except("grants_before", "grants"), typed_grant).alias(
                "removed"
            ),
        )
        return {
            "listings": new_listings,
            "newest": latest(batch, LISTING_KEY),
            "feed": feed,
        }


def explode_change_feed(feed: DataFrame) -> DataFrame:
    """Explode the `GrantChanges` feed into one row per added or revoked grant."""
    changes = explode_lists(feed, {ADD: "added", REMOVE: "removed"}, "action", "grant")
    return changes.select(*_RESPONSE_COLUMNS, "grant.*", "action")


class DriftAlerts:
    """Compares each grant listing with the desired state, for every role that is declared on its target."""

    needs_distinct = False
    tables = {
        "alerts": StoredTable(
            f"{_RESPONSE_SCHEMA}, role_id string, missing bigint, extra bigint"
        )
    }

    def __init__(self, grant_sets: DataFrame):
        desired = complete_grant_sets(grant_sets, DESIRED).withColumn(
            "target", F.coalesce("database_id", "warehouse_id")
        )
        # Add key-only rows to retain roles that are declared with no privileges.
        rows = union_by_name(
            explode_grants(desired), desired.select(*LISTING_KEY, "role_id")
        )
        self.wanted = materialize(
            rows.groupBy(*LISTING_KEY, "role_id").agg(
                _collect_privilege_set().alias("wanted")
            )
        )

    def prepare(self, responses: DataFrame) -> DataFrame:
        listings = parse_documents(classify(responses), "grants")
        return listings.select(
            *_RESPONSE_COLUMNS,
            scans.extract_complete_grants("document.grants").alias("grants"),
        )

    def update(self, batch: DataFrame, store: StreamStore) -> dict[str, DataFrame]:
        batch = materialize(batch.distinct())
        observed = (
            batch.select("seq", F.inline("grants"))
            .groupBy("seq", "role_id")
            .agg(_collect_privilege_set().alias("listed"))
        )
        expected = fan_out(batch.select(*_RESPONSE_COLUMNS), self.wanted, LISTING_KEY)
        joined = null_safe_join(expected, observed, ["seq", "role_id"], "left")
        alerts = joined.withColumn(
            "listed", F.coalesce("listed", F.array())
        ).selectExpr(
            *_RESPONSE_COLUMNS,
            "role_id",
            "bigint(size(array_except(wanted, listed))) AS missing",
            "bigint(size(array_except(listed, wanted))) AS extra",
        )
        existing_alerts = store.read("alerts").filter(_fetched_since_earliest(batch))
        return {
            "alerts": anti_join(
                alerts.filter("missing + extra > 0"), existing_alerts, ["seq"]
            )
        }


def _collect_privilege_set() -> Column:
    return F.expr(
        "collect_set(if(privilege IS NULL, NULL, struct(privilege, with_grant)))"
    )


def _aggregate_observation_spans(rows: DataFrame) -> DataFrame:
    span_aggs = (
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return rows.groupBy(*_ROLE_MEMBER, "was_member").agg(*span_aggs)


class AdminPromotions:
    """Tracks when each member was first and last seen as an admin of a role they didn't administer in `roles`."""

    needs_distinct = False
    tables = {
        "promotions": StoredTable(
            """organization_id string, role_name string, member_id string, was_member boolean, first_seen timestamp,
            last_seen timestamp""",
            _aggregate_observation_spans,
        )
    }

    def __init__(self, roles: DataFrame):
        baseline = (
            observed_memberships(roles)
            .groupBy(*_ROLE_MEMBER)
            .agg(F.max("with_admin").alias("was_admin"))
        )
        self.known = materialize(baseline)

    def prepare(self, responses: DataFrame) -> DataFrame:
        members = observed_memberships(
            scans.roles(parse_documents(classify(responses), "role"), *POLL_ORDER)
        )
        return members.filter("with_admin").select(*_ROLE_MEMBER, *POLL_ORDER)

    def update(self, batch: DataFrame, store: StreamStore) -> dict[str, DataFrame]:
        promoted = null_safe_join(batch, self.known, _ROLE_MEMBER, "left").filter(
            "was_admin IS NOT TRUE"
        )
        observations = promoted.selectExpr(
            *_ROLE_MEMBER,
            "was_admin IS NOT NULL AS was_member",
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
        )
        return {"promotions": _aggregate_observation_spans(observations)}
