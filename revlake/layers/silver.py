"""Silver layer: the latest typed row per customer, subscription and feedback item.

Each source's rules are defined once, as a `Cleaning`. The daily run, merges, streams and removed-row audits all share
that definition, which keeps them consistent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, date_sub, isnull, lit

from revlake.domain import CUSTOMERS, DATE_FORMATS, FEEDBACKS, SUBSCRIPTIONS, Source
from revlake.functions.business import nullify_invalid_nps_score, is_active
from revlake.functions.dates import age_in_days
from revlake.functions.parsing import (
    is_past_midnight,
    parse_boolean,
    parse_date,
    parse_number,
)
from revlake.functions.text import (
    normalize_category,
    normalize_country,
    normalize_subscription_id,
    repair_customer_id,
)
from revlake.operators.ranking import keep_last
from revlake.operators.repeats import keep_last_in_place
from revlake.sources.extracts import ROW_ORDER

# Maps each column that can lose information during cleaning to a temporary column holding its raw string.
_RAW_COLUMNS = {
    column: f"_{column}_as_sent"
    for column in ("created_at", "start_date", "end_date", "nps_score")
}


def raw_value(column: str) -> Column:
    """Return the raw value of a date or score column in the output of `Cleaning.traced`."""
    return col(_RAW_COLUMNS[column])


@dataclass(frozen=True)
class RemovalRule:
    """A rule that removes rows where the `test` predicate is true for `column`."""

    reason: str
    column: str
    test: Callable[[Column], Column] = isnull

    def applies(self) -> Column:
        return self.test(col(self.column))


@dataclass(frozen=True)
class Cleaning:
    """The bronze-to-silver cleaning rules for one source.

    `on_arrival` filters rows before deduplication, so an earlier version of the record is kept. `on_last_version`
    applies after deduplication, so a match deletes the entire record.
    """

    source: Source
    dates: tuple[str, ...]
    conversions: Callable[[], dict[str, Column]]
    on_arrival: RemovalRule
    on_last_version: RemovalRule | None = None
    normalize_key: Callable[[str], Column] = col
    date_formats: tuple[str, ...] = DATE_FORMATS

    def reading(self, date_formats: Sequence[str]) -> "Cleaning":
        """Return the same rules configured to parse the given date formats."""
        return (
            self
            if tuple(date_formats) == self.date_formats
            else replace(self, date_formats=tuple(date_formats))
        )

    def identified(self, df: DataFrame) -> DataFrame:
        """Normalize the key column so that all versions of a record share the same key."""
        return df.withColumn(self.source.key, self.normalize_key(self.source.key))

    def versions(self, df: DataFrame) -> DataFrame:
        """Prepare rows for deduplication by dropping those that match `on_arrival` and normalizing keys."""
        return self.identified(df.filter(~self.on_arrival.applies()))

    def typed(self, df: DataFrame) -> DataFrame:
        """Normalize categorical columns and parse dates, numbers and booleans. Other columns are unchanged."""
        return df.withColumns(self._typed_columns)

    @cached_property
    def _typed_columns(self) -> dict[str, Column]:
        categories = {
            column: normalize_category(column, domain)
            for column, domain in self.source.domains.items()
        }
        dates = {column: parse_date(column, self.date_formats) for column in self.dates}
        return categories | dates | self.conversions()

    def changes(self, df: DataFrame) -> DataFrame:
        """Return typed record versions, ready to merge into a stored table."""
        return self.typed(self.versions(df))

    def is_deletion(self) -> Column:
        """Return a predicate that is true for typed rows that delete their record if they are its latest version."""
        return self.on_last_version.applies() if self.on_last_version else lit(False)

    def traced(
        self,
        df: DataFrame,
        order_col: str,
        deletions: Observation | None = None,
        is_stored: bool = False,
    ) -> DataFrame:
        """Return each record's latest typed version by `order_col`, keeping raw dates and scores for `raw_value`.

        `deletions` observes the number of records deleted by their latest version. Set `is_stored` if `df` is cheap to
        rescan, so that only records with multiple versions are shuffled.
        """
        deduplicate = keep_last_in_place if is_stored else keep_last
        latest_df = deduplicate(self.versions(df), [self.source.key], order_col).drop(
            order_col
        )
        raw_columns = {
            alias: col(column)
            for column, alias in _RAW_COLUMNS.items()
            if column in self.source.columns
        }
        latest_df = self.typed(latest_df.withColumns(raw_columns))
        if deletions is not None:
            latest_df = latest_df.observe(
                deletions, count_if(self.is_deletion()).alias("rows")
            )
        return latest_df.filter(~self.is_deletion())

    def clean(self, df: DataFrame, order_col: str) -> DataFrame:
        """Return each record's latest typed version by `order_col`."""
        return self.traced(df, order_col).drop(*_RAW_COLUMNS.values())


def is_bad_amount(mrr: Column) -> Column:
    """Check whether a parsed amount is null or negative. Zero is a valid price."""
    return ~coalesce(mrr >= 0, lit(False))


CLEANING = {
    CUSTOMERS: Cleaning(
        CUSTOMERS,
        ("created_at",),
        lambda: {"country": normalize_country("country")},
        on_arrival=RemovalRule("null_id", "customer_id"),
    ),
    SUBSCRIPTIONS: Cleaning(
        SUBSCRIPTIONS,
        ("start_date", "end_date"),
        lambda: {"mrr": parse_number("mrr")},
        on_arrival=RemovalRule("no_customer", "customer_id"),
        on_last_version=RemovalRule("bad_mrr", "mrr", is_bad_amount),
        normalize_key=normalize_subscription_id,
    ),
    FEEDBACKS: Cleaning(
        FEEDBACKS,
        ("created_at",),
        lambda: {
            "nps_score": nullify_invalid_nps_score(
                parse_number("nps_score"), normalize_category("channel")
            ),
            "resolved": parse_boolean("resolved"),
        },
        on_arrival=RemovalRule("null_id", "feedback_id"),
        on_last_version=RemovalRule("no_customer", "customer_id"),
    ),
}


def customers(
    bronze_df: DataFrame,
    as_of: date,
    order_col: str = ROW_ORDER,
    date_formats: Sequence[str] = DATE_FORMATS,
    is_stored: bool = False,
) -> DataFrame:
    """Return the latest row per customer id, with the account age in whole days at the start of `as_of`."""
    cleaned = (
        CLEANING[CUSTOMERS]
        .reading(date_formats)
        .traced(bronze_df, order_col, is_stored=is_stored)
    )
    return cleaned.withColumn(
        "customer_age_days", _elapsed_days("created_at", as_of, date_formats)
    ).drop(*_RAW_COLUMNS.values())


def subscriptions(
    bronze_df: DataFrame,
    as_of: date,
    order_col: str = ROW_ORDER,
    date_formats: Sequence[str] = DATE_FORMATS,
    is_stored: bool = False,
) -> DataFrame:
    """Return one row per normalized subscription id with a customer and valid MRR, evaluated at the start of `as_of`."""
    cleaned = (
        CLEANING[SUBSCRIPTIONS]
        .reading(date_formats)
        .traced(bronze_df, order_col, is_stored=is_stored)
    )
    end_date_offset = is_past_midnight(raw_value("end_date"), date_formats).cast("int")
    derived_columns = {
        "is_active": is_active(date_sub(lit(as_of), end_date_offset)),
        "subscription_age_days": _elapsed_days("start_date", as_of, date_formats),
    }
    return cleaned.withColumns(derived_columns).drop(*_RAW_COLUMNS.values())


def time_dependent_columns(source: Source, as_of: date) -> dict[str, Column]:
    """Return expressions for the source's silver columns that depend on `as_of`."""
    if source is SUBSCRIPTIONS:
        return {
            "is_active": is_active(as_of),
            "subscription_age_days": age_in_days("start_date", as_of),
        }
    return (
        {"customer_age_days": age_in_days("created_at", as_of)}
        if source is CUSTOMERS
        else {}
    )


def feedbacks(
    bronze_df: DataFrame,
    order_col: str = ROW_ORDER,
    repair_customer_ids: bool = False,
    date_formats: Sequence[str] = DATE_FORMATS,
    deletions: Observation | None = None,
    discarded_scores: Observation | None = None,
    is_stored: bool = False,
) -> DataFrame:
    """Return the latest row per feedback id, dropping records without a customer id.

    Malformed customer ids are left unchanged unless `repair_customer_ids` is set. `discarded_scores` observes the
    number of out-of-range scores that were set to null.
    """
    cleaned = (
        CLEANING[FEEDBACKS]
        .reading(date_formats)
        .traced(bronze_df, order_col, deletions, is_stored)
    )
    if discarded_scores is not None:
        is_discarded = (
            isnull("nps_score") & parse_number(raw_value("nps_score")).isNotNull()
        )
        cleaned = cleaned.observe(
            discarded_scores, count_if(is_discarded).alias("rows")
        )
    cleaned = cleaned.drop(*_RAW_COLUMNS.values())
    return (
        cleaned.withColumn("customer_id", repair_customer_id("customer_id"))
        if repair_customer_ids
        else cleaned
    )


def _elapsed_days(column: str, as_of: date, date_formats: Sequence[str]) -> Column:
    return age_in_days(column, as_of) - is_past_midnight(
        raw_value(column), date_formats
    ).cast("int")
