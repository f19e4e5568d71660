"""Tracking of the deliveries that have been applied to a table."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from revlake.sources.keyed_table import KeyedTable


def with_initial_change_no(export_df: DataFrame) -> DataFrame:
    """Add a null `change_no` to export rows so that any change supersedes them."""
    return export_df.withColumn("change_no", lit(None).cast("long"))


def count_rows_by_day(df: DataFrame) -> dict[str, int]:
    """Return the row count for each delivery day, keyed by ISO date string."""
    return {
        day.isoformat(): count
        for day, count in df.groupBy("delivered_on").count().collect()
    }


class DeliveryJob(ABC):
    """Base class for jobs that merge deliveries into `table`.

    Applied days and their row counts are committed atomically with the data, so an interrupted job resumes exactly
    where it stopped and a day that receives additional rows is reprocessed.
    """

    table: KeyedTable

    def is_seeded(self) -> bool:
        return self.table.exists()

    def applied(self) -> list[date]:
        """Return the delivery days already applied to the table."""
        return sorted(map(date.fromisoformat, self._applied_rows()))

    def catch_up(self, updates: DataFrame) -> list[date]:
        """Apply deliveries in `updates` that are new or whose row count changed, oldest first; return their days."""
        applied_counts = self._applied_rows()
        delivered_counts = count_rows_by_day(updates)
        pending_days = sorted(
            date.fromisoformat(day)
            for day, count in delivered_counts.items()
            if applied_counts.get(day) != count
        )
        for day in pending_days:
            self.apply(updates, day, delivered_counts[day.isoformat()])
        return pending_days

    def apply(
        self, updates: DataFrame, day: date, row_count: int | None = None
    ) -> None:
        """Apply one day's delivery idempotently. Pass `row_count`, if known, to avoid counting it again."""
        delivery = updates.filter(col("delivered_on") == day).drop("delivered_on")
        self._merge(
            delivery,
            self._applied_rows() | {day.isoformat(): row_count or delivery.count()},
        )

    def _applied_rows(self) -> dict[str, int]:
        return self.table.version().notes.get("applied", {})

    @abstractmethod
    def _merge(self, delivery: DataFrame, applied_counts: dict[str, int]) -> None:
        """Merge raw changes. The final write must be to `table` and record `applied_counts` as `applied` metadata."""
