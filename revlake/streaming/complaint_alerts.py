"""Streaming alerts on the weekly complaint rate."""

from collections.abc import Mapping
from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, trunc, when

from revlake.domain import FEEDBACKS
from revlake.functions.numbers import percent
from revlake.layers.silver import CLEANING
from revlake.operators.joins import KeyFilter, salted_join
from revlake.session import cached
from revlake.sources.extracts import ROW_ORDER
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import Warehouse
from revlake.streaming.job import StreamJob

THRESHOLDS_PCT = {"enterprise": 20, "growth": 25}

_GROUP_KEYS = ("week_start", "plan", "segment")


class ComplaintAlerts(StreamJob):
    """Counts feedback and complaints per week, plan and segment from a stream of raw feedback rows.

    A group raises an alert once it has at least `min_items` and its complaint rate exceeds its plan's threshold. A
    narrow state table (`ledger`) records each item's group, so its count can be retracted when a correction arrives.
    """

    name = "complaint_alerts"

    def __init__(
        self,
        warehouse: Warehouse,
        customers: DataFrame,
        thresholds_pct: Mapping[str, float] = THRESHOLDS_PCT,
        default_threshold_pct: float = 30,
        min_items: int = 10,
    ):
        super().__init__(warehouse)
        self.customers = customers.select("customer_id", "plan", "segment")
        self.thresholds_pct = thresholds_pct
        self.other_threshold_pct = default_threshold_pct
        self.min_items = min_items
        is_missing_group_key = isnull("week_start") | isnull("plan")
        self.ledger = KeyedTable(
            warehouse,
            f"{self.name}_ledger",
            ["feedback_id"],
            ROW_ORDER,
            is_missing_group_key,
            sorted_by_key=True,
        )

    @cached_property
    def _senders(self) -> DataFrame:
        """Customer lookup table, sorted by `customer_id` and written once per job start."""
        self.warehouse.replace(
            f"{self.name}_senders", self.customers.orderBy("customer_id")
        )
        return self.warehouse.read(f"{self.name}_senders")

    def prepare(self, df: DataFrame) -> DataFrame:
        changes = CLEANING[FEEDBACKS].changes(df)
        return changes.select(
            "feedback_id",
            ROW_ORDER,
            "customer_id",
            trunc("created_at", "week").alias("week_start"),
            (col("type") == "complaint").alias("is_complaint"),
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._lacks(self.ledger.name, batch_id):
            with cached(batch) as changes:
                customers = KeyFilter(changes, "customer_id")(self._senders)
                enriched = salted_join(
                    changes, customers, ["customer_id"], spread_by=ROW_ORDER
                )
                self.ledger.merge(enriched.drop("customer_id"), batch_id=batch_id)
        if self._lacks(self.name, batch_id):
            deltas = self.ledger.last_changes().select(
                *_GROUP_KEYS,
                col("sign").alias("feedback_count"),
                when(col("is_complaint"), col("sign")).otherwise(0).alias("complaints"),
            )
            weekly_counts = self._added_to(self.name, deltas, _GROUP_KEYS).filter(
                col("feedback_count") > 0
            )
            alert_columns = {
                "complaint_pct": percent("complaints", "feedback_count"),
                "alert": self._alert(),
            }
            self.warehouse.replace(
                self.name, weekly_counts.withColumns(alert_columns), batch_id=batch_id
            )

    def _alert(self) -> Column:
        """Build the alert condition. Uses decimal arithmetic so a rate exactly at the threshold raises no alert."""
        threshold = coalesce(
            *(
                when(col("plan") == plan, Decimal(str(pct)))
                for plan, pct in self.thresholds_pct.items()
            ),
            lit(Decimal(str(self.other_threshold_pct))),
        )
        feedback_count = col("feedback_count")
        return (feedback_count >= self.min_items) & (
            col("complaints") * 100 > threshold * feedback_count
        )
