"""Parquet tables that a stream updates exactly once per micro-batch."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from grantscope.sources.versions import VersionedOutput, Version

DEFAULT_COMPACT_EVERY = 32

_RUN = "batch"


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and a `merge` function that reduces rows to one per key. Without `merge`, it is append-only.

    `merge` must be associative: merging partial results must equal merging all rows at once.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None


class StreamStore:
    """Stores the tables of one stream. Each micro-batch is committed atomically as one version.

    Tables are merge-on-read and a batch writes only its own rows, because a rewrite on every upsert would
    make batch cost grow with table size. Every `compact_every` batches, merged tables are rewritten in full
    and append-only tables have their recent small parts compacted into one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, StoredTable],
        compact_every: int = DEFAULT_COMPACT_EVERY,
    ):
        self.spark = spark
        self.output = VersionedOutput(spark, path)
        self.tables = tables
        self.compact_every = compact_every
        self.head: Version | None = self.output.latest()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch is already committed, as when Spark replays one after a restart."""
        return self.head is not None and batch_id <= self.head.notes["batch_id"]

    def _parts(self, name: str) -> list[str]:
        """Return the table's data directories, relative to the store root."""
        return self.head.notes["parts"][name] if self.head else []

    def _load(self, name: str, parts: list[str]) -> DataFrame:
        paths = (f"{self.output.folder.path}/{part}" for part in parts)
        return self.spark.read.schema(self.tables[name].schema).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch."""
        merge = self.tables[name].merge
        parts = self._parts(name)
        df = self._load(name, parts)
        return merge(df) if merge and len(parts) > 1 else df

    def upsert(self, batch_id: int, updates: Mapping[str, DataFrame]) -> None:
        """Commit one batch's updates to all tables. Each update must already be merged within the batch."""
        should_compact = (batch_id + 1) % self.compact_every == 0
        outputs, retained_parts = {}, {}
        for name, table in self.tables.items():
            df, parts = updates[name], self._parts(name)
            if should_compact:
                num_retained = (
                    0 if table.merge else max(len(parts) + 1 - self.compact_every, 0)
                )
                df = self._load(name, parts[num_retained:]).unionByName(df)
                parts = parts[:num_retained]
                df = table.merge(df) if table.merge else df
            outputs[name], retained_parts[name] = df, parts

        with self.output.version(batch_id + 1, _RUN) as version:
            version.write(**outputs)
            prefix = f"{self.output.folder.path}/"
            parts = {
                name: [
                    *retained_parts[name],
                    version.path_of(name).removeprefix(prefix),
                ]
                for name in outputs
            }
            version.notes.update(batch_id=batch_id, parts=parts)
        self.head = version
