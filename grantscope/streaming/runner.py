"""Run a monitor over the stream of responses."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantscope.streaming.store import DEFAULT_COMPACT_EVERY, StoredTable, StreamStore


class Monitor(Protocol):
    """Defines a streaming job's tables and how each micro-batch of responses updates them."""

    tables: Mapping[str, StoredTable]

    # Whether Spark must keep state to deduplicate the prepared rows before `update`. Monitors that can
    # detect duplicates from their own tables don't need this state.
    needs_distinct: bool

    def prepare(self, responses: DataFrame) -> DataFrame:
        """Apply stateless transformations to produce the input of `update`, keeping seq and fetched_at."""

    def update(self, batch: DataFrame, store: StreamStore) -> Mapping[str, DataFrame]:
        """Return the rows to write to each table for a prepared batch."""


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a stream. None of them affect its result.

    files_per_batch: maximum number of input files per micro-batch.
    poll_interval: processing-time trigger interval, such as "1 minute". If unset, the stream
        processes all available files and stops.
    compact_every: number of batches between table compactions.
    """

    files_per_batch: int | None = None
    poll_interval: str | None = None
    compact_every: int = DEFAULT_COMPACT_EVERY


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch in which it first arrives.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines them
    before the shuffle. In a stream, `current_timestamp` is the batch timestamp and is stable across replays.
    """
    grouped = stream.withColumn("_batch", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg(F.expr("min(_batch) = max(_batch) AS _new"))
        .filter("_new")
        .drop("_new")
    )


def run_monitor(
    responses: DataFrame, monitor: Monitor, target: str, options: StreamOptions
) -> StreamStore:
    """Run a monitor on a stream of responses until the query terminates, and return its store.

    The checkpoint is saved in `target` alongside the tables, so a later call resumes where this one ended.
    """
    spark = responses.sparkSession
    store = StreamStore(spark, target, monitor.tables, options.compact_every)
    stream = monitor.prepare(responses)
    if monitor.needs_distinct:
        stream = _deduplicate_stream(stream)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebind the batch to the caller's session: the stream's own may have AQE, and thus skew handling, disabled.
        batch = spark.read.schema(batch_df.schema).parquet().union(batch_df)
        try:
            # Spark commits the deduplication state only if the batch is fully consumed, even on a replay.
            if monitor.needs_distinct:
                batch.persist().count()
            if not store.has_batch(batch_id):
                store.upsert(batch_id, monitor.update(batch, store))
        finally:
            batch.unpersist()

    trigger = (
        {"processingTime": options.poll_interval}
        if options.poll_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.start(checkpointLocation=f"{target}/_progress").awaitTermination()
    return store
