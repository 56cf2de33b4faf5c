"""Tests that `run_stages` cleans up its intermediate tables, keeping its final result and any tables it didn't write."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from grantscope.session import (
    run_in_parallel,
    run_stages,
    materialize_table,
    new_scratch_folder,
)
from tests.support.results import rows


def list_scratch_tables(spark) -> set[Path]:
    return set(Path(urlparse(new_scratch_folder(spark)).path).parent.glob("*"))


def doubled(table):
    tasks = [
        partial(materialize_table, table.filter(f"id % 2 = {remainder}"))
        for remainder in (0, 1)
    ]
    even_df, odd_df = run_in_parallel(table.sparkSession, tasks)
    return even_df.union(odd_df).selectExpr("2 * id AS id")


@pytest.fixture
def given(spark):
    return materialize_table(spark.range(3))


def test_keeps_only_final_result_and_existing_tables(spark, given):
    existing_tables = list_scratch_tables(spark)
    result_df = run_stages(
        given,
        [
            doubled,
            lambda table: table,
            lambda table: run_stages(table, [doubled, doubled]),
        ],
    )
    assert rows(result_df) == {(0,), (8,), (16,)}
    assert rows(given) == {(0,), (1,), (2,)}
    assert (
        list_scratch_tables(spark) > existing_tables
        and len(list_scratch_tables(spark) - existing_tables) == 1
    )


def test_failed_stage_leaves_input_readable(given):
    captured_inputs = []

    def failing_stage(table):
        captured_inputs.append(table)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        run_stages(given, [doubled, failing_stage])
    assert rows(run_stages(captured_inputs[0], [doubled])) == {(0,), (4,), (8,)}
    assert rows(captured_inputs[0]) == {(0,), (2,), (4,)}


def test_empty_stage_list_returns_input_unchanged(given):
    assert run_stages(given, []) is given
