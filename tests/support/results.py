"""Helpers for normalizing and comparing Spark and DuckDB results."""

import uuid
from collections import Counter
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.tables import COLUMNS


def create_df(spark: SparkSession, data, schema: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers in each test."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def query_duckdb(folder: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def _to_hashable(value):
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, datetime):
        return value.timestamp()
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(result: DataFrame | pa.Table, *columns: str) -> Counter:
    """Return the rows as a multiset of tuples, optionally selecting only the given columns."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        _to_hashable(row)
        for row in (table.select(columns) if columns else table).to_pylist()
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> set[tuple]:
    """Like `to_multiset`, but assert that there are no duplicate rows and return a set."""
    counts = to_multiset(result, *columns)
    assert all(
        count == 1 for count in counts.values()
    ), f"repeated rows: {counts.most_common(3)}"
    return set(counts)


def assert_rows_equal(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def read_stored_text(folder: str) -> str:
    """Return the decoded contents of all files under a folder as a single string."""
    files = [path for path in Path(folder).rglob("*") if path.is_file()]
    return "".join(
        (
            str(pq.ParquetFile(path).read().to_pylist())
            if path.suffix == ".parquet"
            else path.read_text(errors="replace")
        )
        for path in files
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. After an action, only the final adaptive plan is kept, except in formatted mode."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return (
        output.getvalue()
        if mode == "formatted"
        else output.getvalue().split("== Initial Plan ==")[0]
    )


def _collect_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    return len(_collect_job_ids(spark, action))


def count_shuffled_rows(df: DataFrame) -> int:
    """Collect the DataFrame and return the total number of shuffle records written by its plan."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        records_written = metric.get().value() if metric.isDefined() else 0
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())
