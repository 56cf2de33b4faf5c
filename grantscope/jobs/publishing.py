"""Helpers for publishing versioned job outputs."""

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from grantscope.functions.columns import is_on_side
from grantscope.model import LEGACY, RECORDED
from grantscope.session import new_scratch_folder
from grantscope.sources.tables import Tables, is_known
from grantscope.sources.versions import WriteLayout, VersionedOutput, Version

Outputs = Mapping[str, DataFrame | WriteLayout]


def open_version(
    tables: Tables, target: str | None, job_name: str, **options: object
) -> Version:
    """Open this run's output version in `target`, or in a new scratch directory if `target` is None.

    A run is identified by its job name, options and input file fingerprint. Reruns are idempotent:
    an interrupted run resumes and a completed run is a no-op, so nothing is published twice.
    """
    if target is None:
        return Version(tables.spark, new_scratch_folder(tables.spark))
    run_key = repr((job_name, sorted(options.items()), tables.fingerprint()))
    return VersionedOutput(tables.spark, target).open(
        hashlib.sha256(run_key.encode()).hexdigest()[:16]
    )


def publish(
    tables: Tables,
    target: str | None,
    job_name: str,
    build_outputs: Callable[[], Outputs],
    **options: object
) -> Version:
    """Publish the tables returned by `build_outputs`, which is not called if the version is already committed."""
    with open_version(tables, target, job_name, **options) as version:
        if not version.committed:
            version.write(**build_outputs())
    return version


def partition_by_phase(requests: DataFrame, *extra_partition_cols: str) -> WriteLayout:
    """Return a JSON Lines layout for `requests`, partitioned by phase and then by `extra_partition_cols`."""
    return WriteLayout(
        requests, partition_by=["phase", *extra_partition_cols], format="json"
    )


def replace_state_rows(
    tables: Tables, table_name: str, replace_where: Column, new_rows: DataFrame
) -> DataFrame:
    """Return a declared table's full recorded state, replacing known rows matching `replace_where` with `new_rows`."""
    declared = tables.load(table_name)
    retained_rows = declared.filter(
        is_on_side(RECORDED, LEGACY) & ~(is_known(table_name) & replace_where)
    ).distinct()
    return retained_rows.union(new_rows.select(*declared.columns))
