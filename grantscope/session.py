"""Spark session setup, and helpers that save intermediate results to shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

_ITERATIONS_PER_TABLE = 6
_PARALLEL_ACTIONS = 12

# Paths of the tables that the current `run_stages` call has written and not yet deleted, oldest first.
_stage_tables: ContextVar[list[str]] = ContextVar("stage_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which affect results."""
    builder = SparkSession.builder.appName("grantscope").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all nodes. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="grantscope-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/grantscope/{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, so that the result is not recomputed and survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet: slower to write than a checkpoint, but with pruning and accurate size statistics."""
    path = new_scratch_folder(rows.sparkSession)
    rows.write.parquet(path, compression=compression)
    _stage_tables.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_stages(
    rows: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `stages` to `rows` in order, saving each result with `materialize_table` as the next stage's input.

    Once a result is fully written, the previous result and the stage's intermediate tables are deleted, so the
    shared folder holds at most two results. A stage must not retain its tables for later use.
    """
    spark, written_paths = rows.sparkSession, []
    token = _stage_tables.set(written_paths)
    try:
        for stage in stages:
            rows = materialize_table(stage(rows))
            while len(written_paths) > 1:
                stale_path = spark._jvm.org.apache.hadoop.fs.Path(written_paths.pop(0))
                stale_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                    stale_path, True
                )
    finally:
        _stage_tables.reset(token)
    _stage_tables.get([]).extend(written_paths)
    return rows


def materialize_iteration(rows: DataFrame, number: int) -> DataFrame:
    """Materialize the result of iteration `number` as a checkpoint, or periodically as a Parquet table.

    A checkpoint inherits the optimizer's size estimate, which every self-join squares until query planning
    becomes the bottleneck. Writing a table resets the estimate.
    """
    return (
        materialize(rows)
        if (number + 1) % _ITERATIONS_PER_TABLE
        else materialize_table(rows)
    )


def materialize_with_counts(
    rows: DataFrame, *conditions: str, number: int = 0
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Materialize iteration `number` and count the rows that match each condition during the same write.

    As in `materialize_iteration`, a table is written periodically to reset the size estimate.
    """
    materialized, *counts = materialize_with_metrics(
        rows, *(f"count_if({condition})" for condition in conditions)
    )
    if (number + 1) % _ITERATIONS_PER_TABLE == 0:
        materialized = materialize_table(materialized)
    return materialized, *counts


def materialize_with_metrics(
    rows: DataFrame, *aggregates: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint `rows` and collect integer aggregates during the same write. Null aggregates are returned as 0.

    The observed metrics are read by name, because in Spark 4.1 an `Observation` object leaves the session
    unable to apply a fitted MLlib model.
    """
    metric_exprs = [
        F.expr(f"coalesce(bigint({aggregate}), 0) AS count_{i}")
        for i, aggregate in enumerate(aggregates)
    ]
    observed = rows.observe("counts", *metric_exprs)
    materialized = materialize(observed)
    metrics = observed._jdf.queryExecution().observedMetrics().apply("counts")
    return materialized, *map(metrics.getLong, range(len(metric_exprs)))


def run_to_completion(
    spark: SparkSession, tasks: Sequence[Callable[[], T]]
) -> list[Future[T]]:
    """Run tasks in parallel and return their completed futures. Exceptions are deferred until `result()` is called."""
    with ThreadPoolExecutor(_PARALLEL_ACTIONS) as pool:
        return [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]


def run_in_parallel(spark: SparkSession, tasks: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions in parallel, so that one job's stragglers don't leave the cluster idle."""
    return [future.result() for future in run_to_completion(spark, tasks)]
