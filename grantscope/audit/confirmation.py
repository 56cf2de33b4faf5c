"""Compare planned changes with later polls to determine which were applied."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantscope.audit.history import sequence_by_poll_order
from grantscope.functions.columns import flag, let, make_struct
from grantscope.functions.json import read_json
from grantscope.model import ADD, ORG, POLL_ORDER
from grantscope.operators.joins import semi_join, null_safe_join
from grantscope.operators.sets import explode_lists
from grantscope.operators.skew import find_hot_keys
from grantscope.session import materialize
from grantscope.sources.responses import (
    GONE,
    GOOD,
    classify,
    filter_by_kind,
    filter_by_verdict,
)
from grantscope.sources.scans import extract_complete_grants
from grantscope.sources.schemas import BODY_SCHEMAS

_POLL_KEY = (ORG, "polled")
_ITEM_FIELDS = (
    "role_id",
    "privilege",
    "with_grant",
    "child_role_name",
    "member_id",
    "with_admin",
)


def _serialize_item(fields: Column) -> Column:
    """Serialize a grant, child role or member to JSON, since set operations on strings run in linear time."""
    return F.to_json(fields, {"ignoreNullFields": "true"})


def _extract_poll_listings(responses: DataFrame) -> DataFrame:
    """Return GOOD and GONE grant and role polls with their `polled` resource and `items`. A 404 has no items."""

    def serialize_member(member: Column) -> Column:
        return _serialize_item(
            make_struct(member_id=member["id"], with_admin=flag(member["withAdmin"]))
        )

    def extract_role_items(role: Column) -> Column:
        children = F.transform(
            role["children"],
            lambda child: _serialize_item(make_struct(child_role_name=child["name"])),
        )
        return F.concat(
            *(
                F.coalesce(items, F.array())
                for items in (children, F.transform(role["members"], serialize_member))
            )
        )

    grant_items = F.transform(
        extract_complete_grants(read_json("body", BODY_SCHEMAS["grants"])),
        _serialize_item,
    )
    items = F.when(
        F.col("kind") == "role",
        let(read_json("body", BODY_SCHEMAS["role"]), extract_role_items),
    ).otherwise(grant_items)
    resource_key = F.expr(
        "array(kind, target, if(kind = 'grants', warehouse_id, NULL)) AS polled"
    )
    valid_responses = filter_by_verdict(
        classify(filter_by_kind(responses, "grants", "role")), GOOD, GONE
    )
    return valid_responses.select(
        ORG, resource_key, *POLL_ORDER, F.coalesce(items, F.array()).alias("items")
    )


def confirm_changes(changes: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `status` and `first_agreed_at` (the first matching poll's time) to each grant, membership and edge change.

    A poll matches an addition if it lists the item, and a removal if it doesn't. A change is unpolled if its
    target has no polls, confirmed if the last poll matches, reverted if only earlier polls do, and otherwise
    outstanding. Consecutive polls are diffed as sets, which avoids joining each change to every poll of its target.
    """
    resource_key_expr = """if(role_id IS NULL, array('role', role_name, NULL),
                   array('grants', coalesce(database_id, warehouse_id), warehouse_id))"""
    keyed_changes = materialize(
        changes.withColumns(
            {
                "polled": F.expr(resource_key_expr),
                "item": _serialize_item(F.struct(*_ITEM_FIELDS)),
            }
        )
    )
    listings = materialize(
        semi_join(
            _extract_poll_listings(responses), keyed_changes, _POLL_KEY
        ).distinct()
    )

    polls = sequence_by_poll_order(
        listings, _POLL_KEY, find_hot_keys(listings, _POLL_KEY), ["items"]
    )
    diffs = {
        True: F.array_except("items", F.coalesce("previous.items", F.array())),
        False: F.array_except("previous.items", "items"),
    }
    item_history = explode_lists(polls, diffs, "appears", "item").groupBy(
        *_POLL_KEY, "item"
    )
    item_history = item_history.agg(
        F.expr("min(fetched_at) FILTER (WHERE appears) AS appeared_at"),
        F.expr("min(fetched_at) FILTER (WHERE NOT appears) AS vanished_at"),
        F.expr("min(position) = 1 AS in_first"),
        F.expr("count(*) % 2 = 1 AS in_last"),
    )
    first_polls = listings.groupBy(*_POLL_KEY).agg(
        F.min("fetched_at").alias("first_polled_at")
    )
    joined = null_safe_join(
        null_safe_join(keyed_changes, item_history, [*_POLL_KEY, "item"], "left"),
        first_polls,
        _POLL_KEY,
        "left",
    )

    agreed_at_expr = f"CASE WHEN action = '{ADD}' THEN appeared_at WHEN in_first THEN vanished_at ELSE first_polled_at END"
    status_expr = f"""CASE WHEN first_polled_at IS NULL THEN 'unpolled'
                      WHEN (in_last IS TRUE) = (action = '{ADD}') THEN 'confirmed'
                      WHEN {agreed_at_expr} IS NOT NULL THEN 'reverted' ELSE 'outstanding' END"""
    return joined.selectExpr(
        *changes.columns,
        f"{status_expr} AS status",
        f"{agreed_at_expr} AS first_agreed_at",
    )
