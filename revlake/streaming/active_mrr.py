"""Streaming active MRR, computed from the customer and subscription change streams."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, isnull, lit, when

from revlake.domain import CUSTOMERS, SUBSCRIPTIONS, Source
from revlake.functions.business import has_not_ended
from revlake.functions.numbers import (
    split_amount,
    combine_amount_parts,
    amount_part_names,
    apply_sign,
)
from revlake.incremental.deliveries import with_initial_change_no
from revlake.layers.silver import CLEANING
from revlake.operators.grouping import sum_by_keys, union_all
from revlake.operators.joins import KeyFilter
from revlake.run import Run
from revlake.session import materialize, run_concurrently
from revlake.sources.keyed_table import KeyedTable
from revlake.sources.warehouse import MissingTableError, Warehouse
from revlake.streaming.job import StreamJob

_GROUP_KEYS = ("plan", "segment", "end_date")
_CUSTOMER_GROUP_KEYS = ("customer_id", "plan", "end_date")
_ADDITIVE_COLUMNS = ("active_subscriptions", *amount_part_names("active_mrr"))


def union_change_streams(
    customer_changes: DataFrame, subscription_changes: DataFrame
) -> DataFrame:
    """Union both change streams so they share micro-batches and a checkpoint, which avoids race conditions."""
    streams = {CUSTOMERS: customer_changes, SUBSCRIPTIONS: subscription_changes}
    return union_all(
        changes.withColumn("source_name", lit(source.name))
        for source, changes in streams.items()
    )


class ActiveMrr(StreamJob):
    """Maintains the count and MRR of subscriptions active on `as_of` (default: today) per plan and segment.

    Expects the output of `union_change_streams`. Each batch looks up only the changed subscriptions, subtracts their
    previous contribution and adds the new one. The `books` table stores these aggregates per customer, so a segment
    change does not require rereading subscriptions. Aggregates are also keyed by end date, so neither does an expiry.
    """

    name = "active_mrr"

    def __init__(self, warehouse: Warehouse, as_of: date | None = None):
        super().__init__(warehouse)
        self.as_of = as_of
        self.totals = f"{self.name}_by_end_date"
        self.books = f"{self.name}_books"
        self.state = {
            source: KeyedTable(
                warehouse,
                f"{self.name}_{source.name}",
                [source.key],
                "change_no",
                delete_condition,
                sorted_by_key=True,
            )
            for source, delete_condition in (
                (CUSTOMERS, False),
                (SUBSCRIPTIONS, isnull("active_mrr")),
            )
        }

    def seed(self, customers: DataFrame, subscriptions: DataFrame) -> None:
        """Initialize the state from the silver tables of a full export. No-op if already seeded."""
        if self.warehouse.exists(self.name):
            return
        exports = {CUSTOMERS: customers, SUBSCRIPTIONS: subscriptions}

        def seed_state(source: Source) -> DataFrame:
            self.state[source].seed(
                _select_state_columns(source, with_initial_change_no(exports[source]))
            )
            return self.state[source].read()

        customer_state, subscription_state = run_concurrently(
            self.warehouse.spark, seed_state, exports
        )
        self.warehouse.replace(
            self.books, _entries(subscription_state.withColumn("sign", lit(1)))
        )
        self.warehouse.replace(
            self.totals,
            sum_by_keys(
                _join_customer_segment(self.warehouse.read(self.books), customer_state),
                _GROUP_KEYS,
            ),
        )
        self._publish()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self.warehouse.exists(self.name):
            raise MissingTableError(f"Seed {self.name} before starting its stream.")

        def merge_changes(source: Source) -> None:
            if self._lacks(self.state[source].name, batch_id):
                changes = CLEANING[source].changes(
                    batch.filter(col("source_name") == source.name)
                )
                self.state[source].merge(
                    _select_state_columns(source, changes), batch_id=batch_id
                )

        run_concurrently(self.warehouse.spark, merge_changes, self.state)
        if self._lacks(self.books, batch_id):
            self.warehouse.compact(self.books, fold=_aggregate_by_customer)
            self.warehouse.append(
                self.books,
                _entries(self.state[SUBSCRIPTIONS].last_changes()),
                batch_id=batch_id,
            )
        if self._lacks(self.totals, batch_id):
            self._update_totals(batch_id)
        if self._lacks(self.name, batch_id):
            self._publish(batch_id)

    def _update_totals(self, batch_id: int) -> None:
        """Add the batch's deltas to each customer's current segment, and reassign prior deltas on a segment change."""
        customers = self.state[CUSTOMERS]
        books_version = self.warehouse.version(self.books)
        deltas = self.warehouse.last_part(self.books)
        segment_deltas = _join_customer_segment(
            deltas,
            customers.read(
                KeyFilter(deltas, "customer_id", books_version.parts[-1].rows)
            ),
        )

        segment_changes = materialize(
            _get_segment_changes(
                customers.before_and_after(customers.touched("customer_id"))
            )
        )
        prior_deltas = KeyFilter(segment_changes, "customer_id")(
            self.warehouse.read_parts(self.books, books_version, slice(-1))
        )
        signed_amounts = (
            apply_sign(name, col("sign")).alias(name) for name in _ADDITIVE_COLUMNS
        )
        reassigned_deltas = prior_deltas.join(segment_changes, "customer_id").select(
            *_GROUP_KEYS, *signed_amounts
        )
        totals = self._added_to(
            self.totals, segment_deltas.unionByName(reassigned_deltas), _GROUP_KEYS
        )
        self.warehouse.replace(
            self.totals,
            totals.filter(col("active_subscriptions") > 0),
            batch_id=batch_id,
        )

    def _publish(self, batch_id: int | None = None) -> None:
        as_of = Run.start(self.as_of).as_of
        active_totals = (
            self.warehouse.read(self.totals)
            .filter(has_not_ended(as_of))
            .drop("end_date")
        )
        aggregated = sum_by_keys(active_totals, ["plan", "segment"])
        metrics = aggregated.select(
            "plan",
            "segment",
            "active_subscriptions",
            combine_amount_parts("active_mrr").alias("active_mrr"),
        )
        self.warehouse.replace(
            self.name, metrics, batch_id=batch_id, as_of=as_of.isoformat()
        )


def _select_state_columns(source: Source, df: DataFrame) -> DataFrame:
    """Select the columns stored as state. `active_mrr` is null if a subscription contributes no MRR on any date."""
    if source is CUSTOMERS:
        return df.select("customer_id", "change_no", "segment")
    is_active = (col("status") == "active") & ~CLEANING[source].is_deletion()
    active_mrr = when(is_active, col("mrr")).alias("active_mrr")
    return df.select(
        "subscription_id", "change_no", "customer_id", "plan", "end_date", active_mrr
    )


def _entries(subscriptions: DataFrame) -> DataFrame:
    """Aggregate subscriptions with a `sign` column into per-customer deltas."""
    signed_amounts = {"active_subscriptions": col("sign")} | split_amount(
        "active_mrr", "active_mrr", col("sign")
    )
    return _aggregate_by_customer(
        subscriptions.withColumns(signed_amounts).select(
            *_CUSTOMER_GROUP_KEYS, *_ADDITIVE_COLUMNS
        )
    )


def _aggregate_by_customer(entries: DataFrame) -> DataFrame:
    return sum_by_keys(entries, _CUSTOMER_GROUP_KEYS).orderBy("customer_id")


def _join_customer_segment(entries: DataFrame, customers: DataFrame) -> DataFrame:
    return entries.join(
        customers.select("customer_id", "segment"), "customer_id", "left"
    ).select(*_GROUP_KEYS, *_ADDITIVE_COLUMNS)


def _get_segment_changes(versions: DataFrame) -> DataFrame:
    """Return the old (`sign` -1) and new (`sign` 1) segment of each change. A new customer's old segment is null."""
    old_segment, new_segment = (
        F.max(when(col(flag), col("segment"))) for flag in ("was_current", "is_current")
    )
    segments = versions.groupBy("customer_id").agg(
        old_segment.alias("old"), new_segment.alias("new")
    )
    signed_segments = explode(create_map(lit(-1), "old", lit(1), "new")).alias(
        "sign", "segment"
    )
    return segments.filter(~col("old").eqNullSafe(col("new"))).select(
        "customer_id", signed_segments
    )
