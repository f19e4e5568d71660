"""Versioned Parquet tables stored by name under a root directory.

Overwriting a Parquet directory deletes the old data before the new data exists, and cannot be done while reading it.
Each write therefore goes to a new directory and is then committed as the next version by a small JSON manifest:

    <root>/<table>/00000002-1f0c9a7e/part-*.parquet
    <root>/<table>/_versions/00000002.json

Incomplete writes are never visible, and a job can commit its progress atomically with its data. Each table supports
one writer at a time. Files are never deleted; `unused_folders` lists the directories a retention job may remove.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from revlake import DataError
from revlake.operators.joins import MAX_BROADCAST_KEYS, KeyFilter
from revlake.operators.ranking import keep_last
from revlake.session import scratch_path
from revlake.sources.files import HadoopFileSystem, escape_glob

_TABLE_NAME = re.compile(r"[A-Za-z]\w*", re.ASCII)
_VERSIONS = "_versions"

DELETED = "_deleted"
MAX_PARTS = 32


class MissingTableError(DataError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class Part:
    """The data directory and row count of a single write."""

    folder: str
    rows: int


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its parts, oldest first, and its commit metadata (`notes`).

    A `keyed_by` entry in `notes` marks a merge-on-read table; see `KeyedTable`.
    """

    number: int
    schema: dict[str, Any]
    parts: list[Part]
    notes: dict[str, Any]

    @property
    def rows(self) -> int:
        return sum(part.rows for part in self.parts)


class Warehouse:
    """Manages the tables under `root`, which may be any path that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self._last_seen: dict[str, TableVersion] = {}

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Warehouse":
        """Open the warehouse at `root`, defaulting to a new, empty one in the session's shared scratch directory."""
        return cls(spark, root or scratch_path(spark, "warehouse"))

    def tables(self) -> list[str]:
        return [
            name
            for name in self.files.names(self.root)
            if _TABLE_NAME.fullmatch(name) and self.exists(name)
        ]

    def exists(self, name: str) -> bool:
        return self._latest(name) is not None

    def version(self, name: str) -> TableVersion:
        """Return the table's current version."""
        version = self._latest(name)
        if version is None:
            raise MissingTableError(f"There is no table {name} in {self.root}.")
        return version

    def notes(self, name: str) -> dict[str, Any]:
        """Return the latest commit metadata, or an empty dict if the table does not exist."""
        version = self._latest(name)
        return version.notes if version else {}

    def read(self, name: str, version: TableVersion | None = None) -> DataFrame:
        """Read the current or given version. Keyed tables return the latest row per key, excluding deleted keys.

        The result is a snapshot, unaffected by later writes. While few rows have been merged, unchanged keys bypass
        the deduplication shuffle.
        """
        version = version or self.version(name)
        df = self.read_parts(name, version)
        keyed_by = version.notes.get("keyed_by")
        if keyed_by is None:
            return df
        keys = keyed_by["keys"]
        sequence = keyed_by["sequence"]
        merged_count = version.rows - version.parts[0].rows
        if merged_count > min(MAX_BROADCAST_KEYS, version.parts[0].rows):
            df = keep_last(df, keys, sequence)
        elif merged_count:
            key_filter = KeyFilter(
                self.read_parts(name, version, slice(1, None)),
                keys[0],
                merged_count,
                push=False,
            )
            unchanged_df = key_filter.others(self.read_parts(name, version, slice(1)))
            df = keep_last(key_filter(df), keys, sequence).union(unchanged_df)
        return df.filter(~col(DELETED)).drop(DELETED)

    def read_parts(
        self, name: str, version: TableVersion, parts: slice = slice(None)
    ) -> DataFrame:
        """Read all or a slice of a version's parts as stored, without deduplication."""
        schema = StructType.fromJson(version.schema)
        paths = [
            escape_glob(f"{self._folder(name)}/{part.folder}")
            for part in version.parts[parts]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else self.spark.range(0).select().to(schema)
        )

    def last_part(self, name: str) -> DataFrame:
        """Return the rows from the table's latest write."""
        return self.read_parts(name, self.version(name), slice(-1, None))

    def replace(self, name: str, rows: DataFrame, **notes: Any) -> TableVersion:
        """Overwrite the table's data and schema with `rows`, which may be derived from the table itself."""
        return self.write(name, rows, keep=[], notes=notes)

    def append(self, name: str, rows: DataFrame, **notes: Any) -> TableVersion:
        """Append `rows`, creating the table if needed. Schemas are merged, and missing columns are filled with null."""
        version = self._latest(name)
        if version is None:
            return self.replace(name, rows, **notes)
        schema = StructType.fromJson(version.schema)
        if rows.schema.simpleString() != schema.simpleString():
            rows = rows.to(
                StructType(
                    [
                        *schema,
                        *(
                            field
                            for field in rows.schema
                            if field.name not in schema.names
                        ),
                    ]
                )
            )
        return self.write(name, rows, keep=version.parts, notes=notes)

    def compact(
        self,
        name: str,
        max_parts: int = MAX_PARTS,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the newest parts into one once the table reaches `max_parts`, applying the optional `fold` transform.

        An older part is included only once the newer parts total at least half its size, so large parts are rarely
        rewritten.
        """
        version = self._latest(name)
        if version is None or len(version.parts) < max_parts:
            return
        retained_parts, row_count = list(version.parts), 0
        while retained_parts and (
            len(retained_parts) > max_parts // 2
            or retained_parts[-1].rows <= 2 * row_count
        ):
            row_count += retained_parts.pop().rows
        df = self.read_parts(name, version, slice(len(retained_parts), None))
        self.write(name, fold(df) if fold else df, retained_parts, version.notes)

    def write(
        self, name: str, rows: DataFrame, keep: Sequence[Part], notes: dict[str, Any]
    ) -> TableVersion:
        """Write and commit the next table version: the parts in `keep`, followed by a new part containing `rows`."""
        previous = self._latest(name)
        version_number = previous.number + 1 if previous else 1
        part_dir = f"{version_number:08d}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        rows.observe(observation, count("*").alias("rows")).write.parquet(
            f"{self._folder(name)}/{part_dir}"
        )
        parts = [*keep, Part(part_dir, observation.get["rows"])]
        version = TableVersion(
            version_number, rows.schema.toNullable().jsonValue(), parts, notes
        )
        self.commit(name, version)
        return version

    def commit(self, name: str, version: TableVersion) -> None:
        """Publish the manifest of a fully written version, making it the current one."""
        self.files.publish_text(
            self._version_file(name, version.number), json.dumps(asdict(version))
        )

    def sql(self, query: str) -> DataFrame:
        """Register every table as a temporary view of the same name and run a Spark SQL query."""
        for name in self.tables():
            self.read(name).createOrReplaceTempView(name)
        return self.spark.sql(query)

    def unused_folders(self, name: str) -> list[str]:
        """List directories left by superseded versions and failed writes, excluding any write that may be running."""
        version = self.version(name)
        referenced = {part.folder for part in version.parts}
        unreferenced = [
            folder
            for folder in self.files.names(self._folder(name))
            if folder not in referenced
        ]
        removable = [
            folder
            for folder in unreferenced
            if folder[:8].isdigit() and int(folder[:8]) <= version.number
        ]
        return [f"{self._folder(name)}/{folder}" for folder in removable]

    def _folder(self, name: str) -> str:
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(
                f"A table name is a letter followed by letters, digits or underscores, not {name!r}."
            )
        return f"{self.root}/{name}"

    def _version_file(self, name: str, version_number: int) -> str:
        return f"{self._folder(name)}/{_VERSIONS}/{version_number:08d}.json"

    def _latest(self, name: str) -> TableVersion | None:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        cached_number = self._last_seen[name].number if name in self._last_seen else 0
        latest_number, step = cached_number, 1
        while step:
            found = self.files.exists(self._version_file(name, latest_number + step))
            latest_number, step = (
                (latest_number + step, step * 2)
                if found
                else (latest_number, step // 2)
            )
        if latest_number > cached_number:
            manifest = json.loads(
                self.files.read_text(self._version_file(name, latest_number))
            )
            self._last_seen[name] = TableVersion(
                **manifest | {"parts": [Part(**part) for part in manifest["parts"]]}
            )
        return self._last_seen.get(name)
