"""Incremental processing of delivered files through bronze, silver and gold, exactly once per file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from revlake import DataError
from revlake.domain import SOURCES, Source
from revlake.landing import deliveries
from revlake.landing.load import (
    REJECTED_FILES_TABLE,
    build_bronze_rows,
    delivery_table_name,
)
from revlake.layers.bronze import RUN_ID
from revlake.layers.silver import CLEANING, time_dependent_columns
from revlake.operators.grouping import union_all
from revlake.plans.control_totals import compute_control_totals
from revlake.plans.refresh import build_gold
from revlake.run import Run
from revlake.session import run_concurrently
from revlake.sources.extracts import ROW_ORDER
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import Warehouse

# Orders record versions by day, file ID and record number. Null for export rows, so any delivery supersedes them.
DELIVERY_COLUMN = "_delivery"

_LEDGER_TABLE = "delivered_files"


class IncrementalLayers:
    """Seeds a warehouse's silver tables from the exports and merges delivered files into them, as of `run`'s date.

    Each load first registers its new files in a ledger, and each table records the last load it committed. An
    interrupted load is completed by the next call, whose input must include that load's files.
    """

    def __init__(self, warehouse: Warehouse, run: Run):
        self.warehouse, self.run = warehouse, run
        self.silver = {
            source: KeyedTable(
                warehouse,
                source.silver_table,
                [source.key],
                DELIVERY_COLUMN,
                CLEANING[source].is_deletion(),
            )
            for source in SOURCES
        }

    def is_seeded(self) -> bool:
        return all(
            "load" in self.warehouse.notes(source.silver_table) for source in SOURCES
        )

    def seed(
        self, exports: Mapping[Source, DataFrame], order_column: str = ROW_ORDER
    ) -> None:
        """Initialize the silver tables from the exports, which are not needed afterward."""
        if self.warehouse.exists(_LEDGER_TABLE):
            raise DataError(
                f"{self.warehouse.root} has taken in deliveries already; start from a new warehouse."
            )

        def seed_source(source: Source) -> None:
            cleaned_df = (
                CLEANING[source]
                .clean(exports[source], order_column)
                .withColumns(time_dependent_columns(source, self.run.as_of))
            )
            null_delivery = lit(None).cast(
                "struct<delivered_on: date, file_id: long, record_no: long>"
            )
            self.silver[source].seed(
                cleaned_df.drop(RUN_ID).withColumn(DELIVERY_COLUMN, null_delivery),
                **self.run.notes,
                load=0,
            )

        run_concurrently(self.warehouse.spark, seed_source, SOURCES)

    def load(self, files: DataFrame) -> None:
        """Ingest files with a new `file_id`, regardless of delivery day. Rejected files go to `refused_files`."""
        if not all(
            self.run.wrote(self.warehouse.notes(source.silver_table))
            for source in SOURCES
        ):
            raise DataError(
                f"The silver tables in {self.warehouse.root} were not seeded by run {self.run.run_id}."
            )
        ledger_entries = files.groupBy("file_id").agg(
            F.min("delivered_on").alias("delivered_on")
        )
        if self.warehouse.exists(_LEDGER_TABLE):
            self._complete(files)
            ledger_entries = ledger_entries.join(
                self.warehouse.read(_LEDGER_TABLE), "file_id", "anti"
            )
        self.warehouse.compact(_LEDGER_TABLE)
        self.warehouse.append(
            _LEDGER_TABLE,
            ledger_entries,
            load=self.warehouse.notes(_LEDGER_TABLE).get("load", 0) + 1,
        )
        self._complete(files)

    def publish(self) -> None:
        """Rebuild the four gold tables from the stored silver tables."""
        build_gold(self.warehouse, self.run, again=True)

    def summary(self) -> DataFrame:
        """Return each table's row count and control total and, for silver, how many current rows were delivered."""
        delivered_counts = union_all(
            table.read().agg(
                lit(table.name).alias("table_name"),
                count(DELIVERY_COLUMN).alias("delivered_rows"),
            )
            for table in self.silver.values()
        )
        return (
            compute_control_totals(self.warehouse)
            .drop("finished_in_attempt")
            .join(delivered_counts, "table_name", "left")
        )

    def _complete(self, files: DataFrame) -> None:
        warehouse = self.warehouse
        load_no = self.warehouse.notes(_LEDGER_TABLE)["load"]

        def needs_load(table: str) -> bool:
            return warehouse.notes(table).get("load") != load_no

        def compact_and_append(table: str, df: DataFrame) -> None:
            warehouse.compact(table)
            warehouse.append(table, df, load=load_no)

        if not needs_load(REJECTED_FILES_TABLE):
            return
        ledger_entries = warehouse.last_part(_LEDGER_TABLE)
        if not ledger_entries.join(files, "file_id", "anti").isEmpty():
            raise DataError(
                f"Load {load_no} broke off, and some of its files are no longer offered."
            )
        new_files = files.join(ledger_entries, "file_id", "semi").dropDuplicates(
            ["file_id"]
        )

        def merge_source(source: Source) -> DataFrame:
            if needs_load(delivery_table_name(source)):
                compact_and_append(
                    delivery_table_name(source),
                    build_bronze_rows(new_files, source, self.run),
                )
            records = warehouse.last_part(delivery_table_name(source))
            if needs_load(source.silver_table):
                order_columns = ("delivered_on", "file_id", "record_no")
                sequenced_df = (
                    records.join(ledger_entries, "file_id")
                    .withColumn(DELIVERY_COLUMN, struct(*order_columns))
                    .drop(*order_columns, RUN_ID)
                )
                versions = (
                    CLEANING[source]
                    .changes(sequenced_df)
                    .withColumns(time_dependent_columns(source, self.run.as_of))
                )
                self.silver[source].merge(versions, **self.run.notes, load=load_no)
            return records

        compact_and_append(
            REJECTED_FILES_TABLE,
            deliveries.find_rejected_files(
                new_files, run_concurrently(warehouse.spark, merge_source, SOURCES)
            ),
        )
