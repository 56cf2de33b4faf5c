"""Versioned job outputs with atomic commits.

    target/
      v000001-<run>/
        findings/
        changes/phase=1/  changes/phase=2/
        _MANIFEST.json

The manifest is written last, and readers ignore versions without one. Nothing is renamed in bulk,
overwritten or deleted, so this is safe on object stores and old versions stay readable.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from grantscope.session import run_in_parallel
from grantscope.sources.files import Folder

MANIFEST = "_MANIFEST.json"

_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-(.+)")


@dataclass(frozen=True)
class WriteLayout:
    """A DataFrame with the partition columns and file format to use when writing it."""

    rows: DataFrame
    partition_by: Sequence[str] = ()
    format: str = "parquet"


class Version:
    """A set of tables that is published atomically. As a context manager, it commits unless the block raises."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.committed = self.folder.has(MANIFEST)
        manifest = (
            json.loads(self.folder.read_text(MANIFEST))
            if self.committed
            else {"tables": {}, "notes": {}}
        )
        self.tables: dict[str, dict] = manifest["tables"]
        self.notes: dict[str, object] = manifest["notes"]

    def __enter__(self) -> "Version":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def write(self, **tables: DataFrame | WriteLayout) -> None:
        """Write independent tables in parallel, reusing any that a previous attempt completed."""
        if self.committed:
            return
        tasks = [
            partial(self._write_table, name, table) for name, table in tables.items()
        ]
        self.tables.update(zip(tables, run_in_parallel(self.spark, tasks), strict=True))

    def keep(self, name: str, table: DataFrame | WriteLayout) -> DataFrame:
        """Write a table and read it back, so that downstream tables are derived from the stored data."""
        self.write(**{name: table})
        return self.read(name)

    def _write_table(self, name: str, table: DataFrame | WriteLayout) -> dict:
        layout = table if isinstance(table, WriteLayout) else WriteLayout(table)
        # Skip incomplete folders left by interrupted attempts rather than deleting them.
        for attempt in count(1):
            folder = name if attempt == 1 else f"{name}.attempt-{attempt}"
            if self.folder.has(f"{folder}/_SUCCESS"):
                break
            if not self.folder.has(folder):
                writer = layout.rows.write.format(layout.format).partitionBy(
                    *layout.partition_by
                )
                writer.save(f"{self.folder.path}/{folder}")
                break
        return {
            "folder": folder,
            "format": layout.format,
            "schema": layout.rows.schema.jsonValue(),
        }

    def commit(self) -> None:
        """Write the manifest, making the version visible to readers."""
        if not self.committed:
            self.folder.write_text(
                MANIFEST,
                json.dumps({"tables": self.tables, "notes": self.notes}, indent=1),
            )
            self.committed = True

    def path_of(self, name: str) -> str:
        """Return the path of the folder that holds a table's files."""
        return f"{self.folder.path}/{self.tables[name]['folder']}"

    def read(self, name: str) -> DataFrame:
        """Read a table from this version using the schema it was written with."""
        schema = StructType.fromJson(self.tables[name]["schema"])
        reader = self.spark.read.format(self.tables[name]["format"]).schema(schema)
        return reader.load(self.path_of(name)).selectExpr(
            *(f"`{column}`" for column in schema.names)
        )


class VersionedOutput:
    """The versions in a job's output folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def _newest_first(self) -> list[tuple[int, str]]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, self.folder.names())
        )
        return sorted(((int(match[1]), match[2]) for match in matches), reverse=True)

    def version(self, number: int, run_id: str) -> Version:
        """Return the version with the given number and run id, whether or not it has been written."""
        return Version(self.spark, f"{self.folder.path}/v{number:06d}-{run_id}")

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        versions = (self.version(*version_key) for version_key in self._newest_first())
        return next((version for version in versions if version.committed), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"no committed version in {self.folder.path}")
        return version

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest committed version."""
        return self.current().read(name)

    def open(self, run_id: str) -> Version:
        """Return the version to write to: the most recent one if it has the same run id, otherwise a new one."""
        last_number, last_run_id = next(iter(self._newest_first()), (0, None))
        return self.version(
            last_number if last_run_id == run_id else last_number + 1, run_id
        )
