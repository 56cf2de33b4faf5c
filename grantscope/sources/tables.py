"""Load a job's input tables and enforce their schemas."""

import copy
import os
from collections.abc import Sequence
from concurrent.futures import Future
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantscope.functions.columns import is_on_side
from grantscope.model import CREDENTIAL_KINDS, DESIRED, OBJECT_KINDS, SCOPES, SIDES
from grantscope.session import run_to_completion
from grantscope.sources.files import Folder
from grantscope.sources.schemas import (
    BODY_SCHEMAS,
    DECLARED_TABLE_SCHEMAS,
    TABLE_SCHEMAS,
    enforce_schema,
    get_table_schema,
)
from grantscope.sources.versions import VersionedOutput, Version

# Rows with any other value in these columns come from a newer service or tool, and are ignored.
KNOWN_VALUES = {
    "role_credentials": {"kind": CREDENTIAL_KINDS},
    "declared_objects": {"side": SIDES, "kind": OBJECT_KINDS},
    "grant_sets": {"side": SIDES, "scope": SCOPES},
    "membership_sets": {"side": SIDES},
    "api_responses": {"kind": tuple(BODY_SCHEMAS)},
}

# Key in `Version.notes` that lists the declared tables whose desired rows the version also overrides.
AMENDS_DESIRED = "amends_desired"


def is_known(table_name: str) -> Column:
    """Return a predicate that matches the rows of an input table with a supported kind, side and scope."""
    condition = F.lit(True)
    for column, values in KNOWN_VALUES.get(table_name, {}).items():
        condition &= F.col(column).isin(*values)
    return condition


def _table_property(name: str) -> property:
    return property(lambda tables: tables.load(name).filter(is_known(name)))


class Tables:
    """Input tables stored under `path`, each as a Parquet file or folder named `<table>.parquet`.

    Tables are loaded lazily, so a job requires only those that it reads. `after` lists the output folders
    of upstream jobs, oldest first. The observed tables and recorded state that those jobs published
    override the ones in `path`. Desired rows come from `path` unless an upstream job amended them.
    """

    storage_profiles = _table_property("storage_profiles")
    warehouses = _table_property("warehouses")
    catalog_databases = _table_property("catalog_databases")
    org_members = _table_property("org_members")
    catalog_roles = _table_property("catalog_roles")
    role_credentials = _table_property("role_credentials")
    role_grants = _table_property("role_grants")
    declared_objects = _table_property("declared_objects")
    grant_sets = _table_property("grant_sets")
    membership_sets = _table_property("membership_sets")
    lookup_requests = _table_property("lookup_requests")
    api_responses = _table_property("api_responses")

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike, *, after: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self.earlier = [
            VersionedOutput(spark, output_path).current() for output_path in after
        ]
        self.names = tuple(TABLE_SCHEMAS)
        self._opened: dict[str, Future[DataFrame]] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: "Source", *names: str) -> "Tables":
        """Create a `Tables` from `source`. If `names` is given, only those tables are readable and fingerprinted.

        The named tables are opened in parallel, since each needs a file listing and a Spark job to read its schema.
        """
        tables = copy.copy(source) if isinstance(source, Tables) else cls(spark, source)
        tables.names = tuple(sorted(set(names))) or tables.names
        return tables

    def _origins(self, name: str) -> tuple[Version | None, Version | None]:
        """Return the source versions of a table's desired rows and of its other rows. None means the input folder."""
        versions = [
            version for version in reversed(self.earlier) if name in version.tables
        ]
        amendments = [
            version
            for version in versions
            if name in version.notes.get(AMENDS_DESIRED, ())
        ]
        return next(
            iter(amendments if name in DECLARED_TABLE_SCHEMAS else versions), None
        ), next(iter(versions), None)

    def load(self, name: str) -> DataFrame:
        """Load all rows of a table, including those of unknown kinds."""
        if name not in self.names:
            raise KeyError(
                f"{name} is not among this job's inputs: {', '.join(self.names)}"
            )
        if name not in self._opened:
            to_open = (
                [name]
                if self.names == tuple(TABLE_SCHEMAS)
                else sorted(set(self.names) - set(self._opened))
            )
            futures = run_to_completion(
                self.spark, [partial(self._open, table_name) for table_name in to_open]
            )
            self._opened.update(zip(to_open, futures, strict=True))
        return self._opened[name].result()

    def _open(self, name: str) -> DataFrame:
        def read(version: Version | None) -> DataFrame:
            df = (
                version.read(name)
                if version
                else self.spark.read.parquet(f"{self.path}/{name}.parquet")
            )
            return enforce_schema(df, get_table_schema(name), name)

        desired_version, other_version = self._origins(name)
        if desired_version is other_version:
            return read(other_version)
        return (
            read(desired_version)
            .filter(is_on_side(DESIRED))
            .union(read(other_version).filter(~is_on_side(DESIRED)))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        reader = self.spark.readStream.schema(get_table_schema(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches it.
        return reader.parquet(f"{self.path}/{{{name}.parquet}}").filter(is_known(name))

    def fingerprint(self) -> str:
        """Return a string that changes when an input file is added, removed or rewritten. Only metadata is read."""
        folder = Folder(self.spark, self.path)
        origins = {name: self._origins(name) for name in self.names}
        folder_tables = (name for name, versions in origins.items() if None in versions)
        paths = [
            f"{self.path}/{name}.parquet"
            for name in folder_tables
            if folder.has(f"{name}.parquet")
        ]
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
        digest = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()[0]
        version_paths = (
            version.folder.path
            for pair in origins.values()
            for version in dict.fromkeys(pair)
            if version
        )
        return " ".join([str(digest), *version_paths])


Source = str | os.PathLike | Tables
