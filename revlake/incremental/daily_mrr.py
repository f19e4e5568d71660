"""Incrementally maintained MRR snapshots, one per delivery day.

Revenue by dimension is a sum over subscriptions joined to customers. Each change is represented as signed rows that
retract the record's old version and add the new one, so the join expands into three terms:

    existing subscriptions x existing customers     stored as movements by earlier calls
    subscription changes   x existing customers
    all subscription rows  x customer changes

The last two scale only with the new deliveries, which are cleaned once. State tables are sorted by key.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    greatest,
    lag,
    lit,
    struct,
    when,
)

from revlake import DataError
from revlake.domain import CUSTOMERS, SUBSCRIPTIONS, Source
from revlake.functions.numbers import split_amount, amount_part_names, apply_sign
from revlake.incremental.deliveries import count_rows_by_day
from revlake.layers.gold import MRR_DIMENSIONS, mrr_metrics
from revlake.layers.silver import CLEANING
from revlake.operators.grouping import sum_by_keys, totals_by_dimension, union_all
from revlake.operators.joins import KeyFilter
from revlake.operators.ranking import keep_last
from revlake.session import materialize, run_concurrently
from revlake.sources.warehouse import Warehouse

# The non-key columns of each source that the metrics depend on.
_RELEVANT_COLUMNS = {
    CUSTOMERS: ("segment", "country"),
    SUBSCRIPTIONS: (
        "customer_id",
        "plan",
        "billing_cycle",
        "status",
        "mrr",
        "end_date",
    ),
}
_ENTRY_KEYS = ("customer_id", "plan", "billing_cycle", "day", "active_until")
_MOVEMENT_KEYS = (*MRR_DIMENSIONS, "day", "active_until")
_ADDITIVE_COLUMNS = ("subscriptions", *amount_part_names("mrr"))


class DailyMrr:
    """Maintains the table `name`, which holds revenue metrics per delivery day, and its state tables.

    The state tables hold each source's record versions, per-customer entries and MRR movements, all dated by `day`.
    """

    def __init__(self, warehouse: Warehouse, name: str = "gold_mrr_by_day"):
        self.warehouse = warehouse
        self.name = name

    def is_seeded(self) -> bool:
        return self.warehouse.exists(f"{self.name}_movements")

    def seed(self, customers: DataFrame, subscriptions: DataFrame) -> None:
        """Initialize the state tables, including the opening movements, from the silver tables of a full export."""
        silver_dfs = {CUSTOMERS: customers, SUBSCRIPTIONS: subscriptions}

        def seed_source(source: Source) -> None:
            export_df = silver_dfs[source].withColumns(
                {"day": _min_date(), "change_no": lit(None).cast("long")}
            )
            self.warehouse.replace(
                f"{self.name}_{source.name}",
                _versions(source, export_df).orderBy(source.key),
            )

        run_concurrently(self.warehouse.spark, seed_source, silver_dfs)
        entries = _entries(
            self._state(SUBSCRIPTIONS.name).select(
                "day", "version.*", lit(1).alias("sign")
            )
        )
        self.warehouse.replace(f"{self.name}_entries", entries.orderBy("customer_id"))
        enriched_entries = _join_customer_dimensions(
            self._state("entries"), self._state(CUSTOMERS.name)
        )
        self.warehouse.replace(f"{self.name}_movements", _movements([enriched_entries]))

    def publish(
        self,
        customer_updates: DataFrame,
        subscription_updates: DataFrame,
        days: Sequence[date] | None = None,
    ) -> None:
        """Compute and write the metrics for `days`, leaving other days unchanged.

        `days` defaults to the first delivery day that is new or whose row count has changed, plus all later ones.
        Both inputs must contain every delivery from the earliest of `days` onward; earlier ones are not needed.
        """
        updates = {CUSTOMERS: customer_updates, SUBSCRIPTIONS: subscription_updates}
        delivered_counts = count_rows_by_day(union_all(updates.values()))
        applied_counts = self.warehouse.notes(self.name).get("applied", {})
        days = (
            _days_to_publish(delivered_counts, applied_counts)
            if days is None
            else sorted(days)
        )
        if days:
            self._take_in(
                updates, days[0], through=max([days[-1].isoformat(), *delivered_counts])
            )
            start_day = days[0].isoformat()
            applied_counts = {
                day: count for day, count in applied_counts.items() if day < start_day
            }
            applied_counts |= {
                day: count
                for day, count in delivered_counts.items()
                if day >= start_day
            }
        elif self.warehouse.exists(self.name):
            return

        metrics = _figures(self._state("movements"), days)
        if self.warehouse.exists(self.name):
            metrics = (
                self.read().filter(~col("delivered_on").isin(days)).unionByName(metrics)
            )
        self.warehouse.replace(self.name, metrics, applied=applied_counts)

    def read(self) -> DataFrame:
        """Return the metrics for every published day."""
        return self.warehouse.read(self.name)

    def _take_in(
        self, updates: dict[Source, DataFrame], start_day: date, through: str
    ) -> None:
        """Ingest deliveries from `start_day` onward into the state tables, replacing existing rows for those days."""

        def read_prior_state(table: str) -> DataFrame:
            return self._state(table).filter(col("day") < start_day)

        def get_prior_versions(source: Source, df: DataFrame) -> DataFrame:
            return keep_last(
                KeyFilter(df, source.key)(read_prior_state(source.name)),
                [source.key],
                "change_no",
            )

        def write_state(table: str, df: DataFrame, sort_key: str) -> None:
            name = f"{self.name}_{table}"
            if self.warehouse.notes(name).get("through", "") >= start_day.isoformat():
                self.warehouse.replace(
                    name,
                    read_prior_state(table).unionByName(df).orderBy(sort_key),
                    through=through,
                )
            else:
                self.warehouse.compact(name, fold=lambda parts: parts.orderBy(sort_key))
                self.warehouse.append(name, df.orderBy(sort_key), through=through)

        def ingest_changes(source: Source) -> DataFrame:
            changes = CLEANING[source].changes(
                updates[source].filter(col("delivered_on") >= start_day)
            )
            changes = _versions(
                source, changes.withColumnRenamed("delivered_on", "day")
            )
            daily_versions = materialize(
                keep_last(changes, [source.key, "day"], "change_no")
            )
            write_state(source.name, daily_versions, source.key)
            return materialize(
                _build_changelog(
                    source.key,
                    get_prior_versions(source, daily_versions).drop("day"),
                    daily_versions,
                )
            )

        customer_changelog, subscription_changelog = run_concurrently(
            self.warehouse.spark, ingest_changes, updates
        )
        new_entries = _entries(subscription_changelog)
        affected_entries = KeyFilter(customer_changelog, "customer_id")(
            read_prior_state("entries")
        ).unionByName(new_entries)
        movements = _movements(
            [
                _join_customer_dimensions(
                    new_entries, get_prior_versions(CUSTOMERS, subscription_changelog)
                ),
                _reassign_entries(affected_entries, customer_changelog),
            ]
        )
        pending_writes = [
            ("entries", new_entries, "customer_id"),
            ("movements", movements, "day"),
        ]
        run_concurrently(
            self.warehouse.spark, lambda args: write_state(*args), pending_writes
        )

    def _state(self, table: str) -> DataFrame:
        return self.warehouse.read(f"{self.name}_{table}")


def _days_to_publish(
    delivered_counts: dict[str, int], applied_counts: dict[str, int]
) -> list[date]:
    start_day = min(
        (
            day
            for day, count in delivered_counts.items()
            if applied_counts.get(day) != count
        ),
        default=None,
    )
    if start_day is None:
        return []
    if missing_days := sorted(
        day for day in applied_counts if day > start_day and day not in delivered_counts
    ):
        raise DataError(
            f"The delivery of {start_day} has changed, so those of {', '.join(missing_days)} are needed again."
        )
    return [
        date.fromisoformat(day) for day in sorted(delivered_counts) if day >= start_day
    ]


def _min_date() -> Column:
    return lit(date.min.isoformat()).cast("date")


def _versions(source: Source, df: DataFrame) -> DataFrame:
    return df.select(
        source.key,
        "day",
        "change_no",
        struct(*_RELEVANT_COLUMNS[source]).alias("version"),
    )


def _build_changelog(
    key: str, prior_versions: DataFrame, daily_versions: DataFrame
) -> DataFrame:
    """For each `day` a record changed, emit its new version with `sign` 1 and its previous version with `sign` -1.

    The previous version of a new record is all nulls. A change delivered after a newer one is ignored.
    """
    key_window = Window.partitionBy(key).orderBy("day")
    is_newest = col("change_no").eqNullSafe(F.max("change_no").over(key_window))
    effective_changes = (
        union_all([daily_versions, prior_versions])
        .withColumn("is_newest", is_newest)
        .filter("is_newest")
        .withColumn("former", lag("version").over(key_window))
        .filter(col("day").isNotNull() & ~col("version").eqNullSafe(col("former")))
    )
    signed_versions = explode(create_map(lit(1), "version", lit(-1), "former")).alias(
        "sign", "version"
    )
    return effective_changes.select(key, "day", signed_versions).select(
        key, "day", "sign", "version.*"
    )


def _entries(signed_versions: DataFrame) -> DataFrame:
    """Sum signed subscription versions into additive entries, effective from `day` and active before `active_until`.

    Pre-aggregating before joins bounds a customer's entries by the number of dates rather than subscriptions.
    """
    entries = signed_versions.filter(
        ~CLEANING[SUBSCRIPTIONS].is_deletion()
    ).withColumns(
        {
            "active_until": when(col("status") == "active", col("end_date")).otherwise(
                _min_date()
            ),
            "subscriptions": col("sign"),
            **split_amount("mrr", "mrr", col("sign")),
        }
    )
    return sum_by_keys(entries.select(*_ENTRY_KEYS, *_ADDITIVE_COLUMNS), _ENTRY_KEYS)


def _join_customer_dimensions(entries: DataFrame, customers: DataFrame) -> DataFrame:
    return entries.join(
        customers.select("customer_id", "version.*"), "customer_id", "left"
    )


def _reassign_entries(entries: DataFrame, customer_changelog: DataFrame) -> DataFrame:
    """Retract a changed customer's entries from their old segment and country and add them to the new ones."""
    signed_amounts = {name: apply_sign(name, col("sign")) for name in _ADDITIVE_COLUMNS}
    joined_df = entries.join(
        customer_changelog.withColumnRenamed("day", "moved_on"), "customer_id"
    )
    return joined_df.withColumns(signed_amounts | {"day": greatest("day", "moved_on")})


def _movements(entry_dfs: Sequence[DataFrame]) -> DataFrame:
    return sum_by_keys(
        union_all(entry_dfs).select(*_MOVEMENT_KEYS, *_ADDITIVE_COLUMNS), _MOVEMENT_KEYS
    )


def _figures(movements: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute the MRR metrics for each of `days` by summing all movements up to and including that day.

    A movement counts toward the totals from its `day`. On expiry, it is subtracted from the active metrics only.
    """
    expires_on = when(col("active_until").isNotNull(), greatest("day", "active_until"))
    dates_by_sign = create_map(lit(1), "day", lit(-1), expires_on)
    sign = col("sign")
    total_columns = zip(
        ["subscription_count", *amount_part_names("total_mrr")], _ADDITIVE_COLUMNS
    )
    active_columns = zip(
        ["active_subscription_count", *amount_part_names("active_mrr")],
        _ADDITIVE_COLUMNS,
    )
    deltas = {name: when(sign > 0, col(column)) for name, column in total_columns}
    deltas |= {name: apply_sign(column, sign) for name, column in active_columns}
    totals = totals_by_dimension(
        movements.select("*", explode(dates_by_sign).alias("sign", "since")),
        MRR_DIMENSIONS,
        *(F.sum(delta).alias(name) for name, delta in deltas.items()),
        within=["since"],
    )
    group_keys = ["delivered_on", "dimension", "dimension_value"]
    exploded_df = totals.withColumn(
        "delivered_on", explode(lit(sorted(set(days))).cast("array<date>"))
    )
    metrics = sum_by_keys(
        exploded_df.filter(col("since") <= col("delivered_on")).drop("since"),
        group_keys,
    )
    return metrics.filter(col("subscription_count") > 0).select(
        *group_keys, *mrr_metrics()
    )
