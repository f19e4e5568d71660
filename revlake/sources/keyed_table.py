"""A merge-on-read warehouse table that supports upserts and deletes by key without a full rewrite."""

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
)

from revlake.operators.joins import MAX_BROADCAST_KEYS, KeyFilter
from revlake.operators.ranking import keep_last
from revlake.sources.warehouse import DELETED, MAX_PARTS, TableVersion, Warehouse

_IS_NEW = "_is_new"


class KeyedTable:
    """A table whose current row for each key is the one with the highest `sequence`, regardless of merge order.

    Merges are idempotent and write only the incoming rows, so their cost is independent of table size. Reads
    deduplicate by key, and the table is compacted once it reaches `max_parts` parts. A row matching `deletes` is a
    tombstone: it deletes its key if it is the latest row, and is retained so late older rows cannot restore the key.

    Set `sorted_by_key` for tables used in point lookups, so that fetching a few keys reads only a few Parquet pages.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        sequence: str,
        deletes: Column | bool = False,
        max_parts: int = MAX_PARTS,
        sorted_by_key: bool = False,
    ):
        self.warehouse = warehouse
        self.name = name
        self.keys = keys
        self.sequence = sequence
        self.deletes = lit(deletes)
        self.max_parts = max_parts
        self.sorted_by_key = sorted_by_key
        self._keyed_by = {"keys": list(keys), "sequence": sequence}

    def exists(self) -> bool:
        return self.warehouse.exists(self.name)

    def version(self) -> TableVersion:
        return self.warehouse.version(self.name)

    def seed(self, rows: DataFrame, **notes: Any) -> None:
        """Create or overwrite the table with rows that are already unique by key."""
        output_df = self._in_order(rows.withColumn(DELETED, self.deletes))
        self.warehouse.replace(self.name, output_df, keyed_by=self._keyed_by, **notes)

    def merge(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert `rows`. An existing key is updated or deleted only if the incoming `sequence` is higher."""
        self.merge_unique(self._winners(rows), **notes)

    def merge_unique(self, rows: DataFrame, **notes: Any) -> None:
        """Merge rows that are already unique by key, skipping the deduplication shuffle."""
        self.warehouse.compact(self.name, self.max_parts, self._folded)
        output_df = self._in_order(
            rows.withColumn(DELETED, self.deletes), across_files=not self.exists()
        )
        self.warehouse.append(self.name, output_df, keyed_by=self._keyed_by, **notes)

    def settle(self, max_merged_rows: int = MAX_BROADCAST_KEYS) -> None:
        """Compact the table into one part if so many rows have been merged that every read needs a full shuffle."""
        version = self.version()
        if version.rows - version.parts[0].rows > max_merged_rows:
            self.warehouse.write(
                self.name, self._folded(self.history()), [], version.notes
            )

    def read(self, key_filter: KeyFilter | None = None) -> DataFrame:
        """Return the current rows, optionally restricted by a `key_filter` on one of the key columns."""
        if key_filter is None:
            return self.warehouse.read(self.name)
        return (
            self._winners(key_filter(self.history()))
            .filter(~col(DELETED))
            .drop(DELETED)
        )

    def history(self, parts: slice = slice(None)) -> DataFrame:
        """Return all stored rows, including tombstones and superseded rows not yet removed by compaction."""
        return self.warehouse.read_parts(self.name, self.version(), parts)

    def last_merge(self) -> DataFrame:
        """Return the rows written by the latest merge."""
        return self.history(slice(-1, None))

    def touched(self, column: str) -> KeyFilter:
        """Build a filter for the values of `column` in the latest merge."""
        return KeyFilter(
            self.last_merge(), column, at_most=self.version().parts[-1].rows
        )

    def before_and_after(
        self, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest merge's before (`was_current`) and after (`is_current`) images for the selected keys.

        Each key has at most one row per part, which bounds the window size. Ties keep the existing row.
        """
        existing_df = self.history(slice(-1)).withColumn(_IS_NEW, lit(False))
        df = key_filter(
            existing_df.unionByName(self.last_merge().withColumn(_IS_NEW, lit(True)))
        )
        window = Window.partitionBy(*self.keys).orderBy(
            desc_nulls_last(self.sequence), _IS_NEW
        )
        is_existing = ~col(_IS_NEW)
        existing_rank = count_if(is_existing).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        flags = {
            "was_current": is_existing & (existing_rank == 1),
            "is_current": row_number().over(window) == 1,
        }
        return (
            df.withColumns(flags)
            .filter(greatest(*flags) & ~col(DELETED))
            .drop(_IS_NEW, DELETED)
        )

    def last_changes(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the latest merge's changelog: `sign` is 1 for new current rows and -1 for replaced or deleted rows.

        Pass `key_filter` if there is a cheaper way to select the keys affected by the merge.
        """
        df = self.before_and_after(key_filter or self.touched(self.keys[0]))
        sign = col("is_current").cast("int") - col("was_current").cast("int")
        return (
            df.withColumn("sign", sign)
            .filter(col("sign") != 0)
            .drop("was_current", "is_current")
        )

    def _winners(self, rows: DataFrame) -> DataFrame:
        return keep_last(rows, self.keys, self.sequence)

    def _folded(self, rows: DataFrame) -> DataFrame:
        return self._in_order(self._winners(rows))

    def _in_order(self, rows: DataFrame, across_files: bool = True) -> DataFrame:
        """Sort by key if enabled. Later merges sort within partitions to avoid a shuffle; compaction sorts globally."""
        if not self.sorted_by_key:
            return rows
        return (
            rows.orderBy(*self.keys)
            if across_files
            else rows.sortWithinPartitions(*self.keys)
        )
