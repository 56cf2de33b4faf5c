"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from grantscope.jobs import sql, streams
from grantscope.streaming.catalog import CurrentCatalog
from grantscope.streaming.runner import StreamOptions
from grantscope.streaming.store import StreamStore
from tests.support.results import assert_rows_equal, query_duckdb, rows
from tests.support.tables import (
    make_grants_body,
    read_table,
    make_response,
    write_table,
)

STREAMS = [name for name in sql.names() if name.startswith("stream_")]


class ResponseFeed:
    """Input folder that simulates a file stream source by writing each batch of responses as a new Parquet file."""

    def __init__(self, folder):
        self.folder = folder
        self.arrivals = folder / "api_responses.parquet"
        self.arrivals.mkdir(parents=True)

    def deliver(self, responses):
        write_table(
            self.arrivals / f"{len(list(self.arrivals.iterdir()))}.parquet",
            "api_responses",
            responses,
        )


@pytest.fixture
def feed(tmp_path):
    return ResponseFeed(tmp_path / "feed")


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_with_restart_matches_batch_query(
    spark, tangle, feed, target, monkeypatch, name
):
    for table in ("catalog_roles", "grant_sets"):
        write_table(feed.folder / f"{table}.parquet", table, read_table(tangle, table))
    responses = read_table(tangle, "api_responses")
    Random(5).shuffle(responses)

    def run_stream():
        return getattr(streams, name)(
            spark, feed.folder, target, options=StreamOptions(1, compact_every=2)
        )

    original_upsert = StreamStore.upsert

    def upsert_then_crash(store, batch_id, updates):
        original_upsert(store, batch_id, updates)
        if batch_id == 1:
            raise RuntimeError("stopped before Spark saved its progress")

    feed.deliver(responses[0::3])
    feed.deliver(responses[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(StreamStore, "upsert", upsert_then_crash)
        run_stream()
    feed.deliver(responses[2::3] + responses[:30])
    assert_rows_equal(run_stream().toArrow(), query_duckdb(tangle, sql.load_sql(name)))


def test_late_listing_corrects_change_feed(spark, feed, target):
    def collect_changes():
        return rows(
            streams.stream_grant_changes(spark, feed.folder, target),
            "seq",
            "privilege",
            "action",
        )

    feed.deliver(
        [
            make_response(1, "grants", make_grants_body("A")),
            make_response(3, "grants", make_grants_body("B")),
        ]
    )
    assert collect_changes() == {(3, "A", "remove"), (3, "B", "add")}
    feed.deliver([make_response(4, "grants", make_grants_body("B"), hour=2)])
    assert collect_changes() == {(4, "A", "remove"), (4, "B", "add")}
    assert collect_changes() == {(4, "A", "remove"), (4, "B", "add")}


def test_history_is_read_only_for_late_listings_and_lateness_is_unbounded(
    spark, feed, target, monkeypatch
):
    def collect_changes():
        return rows(
            streams.stream_grant_changes(spark, feed.folder, target),
            "seq",
            "privilege",
            "action",
        )

    feed.deliver(
        [
            make_response(seq, "grants", make_grants_body("A"), hour=seq * 1000)
            for seq in (1, 2, 3)
        ]
    )
    assert collect_changes() == set()
    original_read = StreamStore.read
    with monkeypatch.context() as patch:
        patch.setattr(
            StreamStore,
            "read",
            lambda store, name: original_read(store, name).filter(
                str(name == "newest")
            ),
        )
        feed.deliver(
            [make_response(4, "grants", make_grants_body("A", "B"), hour=4000)]
        )
        streams.stream_grant_changes(spark, feed.folder, target)
    feed.deliver([make_response(5, "grants", make_grants_body(), hour=1500)])
    assert collect_changes() == {(4, "B", "add"), (5, "A", "remove"), (2, "A", "add")}


def test_late_document_does_not_restore_deleted_object(spark, feed, target):
    feed.deliver([make_response(5, "database", None, status=404)])
    streams.stream_current_catalog(spark, feed.folder, target)
    feed.deliver(
        [make_response(6, "database", {}, hour=1), make_response(7, "database", "{")]
    )
    assert rows(
        streams.stream_current_catalog(spark, feed.folder, target), "seq", "present"
    ) == {(5, False)}
    quarantine_df = StreamStore(spark, target, CurrentCatalog.tables).read("quarantine")
    assert rows(quarantine_df, "seq", "reason") == {(7, "invalid_json")}


def test_export_health_deduplicates_and_counts_arbitrarily_late_responses(
    spark, feed, target
):
    feed.deliver(
        [make_response(1, "role", {}), make_response(2, "role", {}, hour=9000)]
    )
    feed.deliver([make_response(1, "role", {}), make_response(3, "role", {}, hour=1.5)])
    options = StreamOptions(files_per_batch=1)
    assert rows(
        streams.stream_export_health(spark, feed.folder, target, options=options),
        "good",
    ) == {(1,), (2,)}


def test_stream_without_input_returns_empty_table(spark, feed, target):
    assert streams.stream_export_health(spark, feed.folder, target).isEmpty()
