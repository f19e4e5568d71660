"""Named data quality queries. `data_dir` is a refreshed warehouse or a directory of raw extracts."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revlake.domain import (
    CUSTOMERS,
    DEFAULT_AS_OF,
    FEEDBACKS,
    SOURCES,
    SUBSCRIPTIONS,
    Source,
)
from revlake.layers.tables import open_layers
from revlake.operators.grouping import union_all
from revlake.quality import checks, integrity, profiles, removals, suites
from revlake.quality.checks import Check, run_checks
from revlake.session import run_concurrently
from revlake.sources.extracts import ROW_ORDER, read_raw
from revlake.sources.warehouse import Warehouse


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def _run_suite(
    spark: SparkSession, data_dir: str, source: Source, suite: Sequence[Check]
) -> DataFrame:
    return run_checks(read_raw(spark, data_dir, source), source.bronze_table, suite)


def _run_all_suites(
    spark: SparkSession, data_dir: str, build_suite: Callable[[Source], Sequence[Check]]
) -> DataFrame:
    return union_all(
        _run_suite(spark, data_dir, source, build_suite(source)) for source in SOURCES
    )


def validate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the customer suite: required values, allowed plans and segments, and missing countries."""
    return suites.validate(read_raw(spark, data_dir, CUSTOMERS), CUSTOMERS)


def validate_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the subscription suite: required values, MRR, billing cycles and ID formats."""
    return suites.validate(read_raw(spark, data_dir, SUBSCRIPTIONS), SUBSCRIPTIONS)


def validate_feedbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feedback suite: required values, NPS score range, allowed categories and score counts by channel."""
    return suites.validate(read_raw(spark, data_dir, FEEDBACKS), FEEDBACKS)


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extract's file schema has every expected column, and report its row count."""

    def validate_schema(source: Source) -> DataFrame:
        raw_df = read_raw(spark, data_dir, source, as_stored=True)
        suite = [
            checks.row_count(),
            *(checks.has_column(raw_df, column) for column in source.columns),
        ]
        return run_checks(raw_df, source.bronze_table, suite)

    return union_all(map(validate_schema, SOURCES))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in the required columns of all three sources."""
    return _run_all_suites(spark, data_dir, suites.required_values)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the optional columns of all three sources."""
    return _run_all_suites(spark, data_dir, suites.optional_values)


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription rows with negative MRR."""
    return _run_suite(spark, data_dir, SUBSCRIPTIONS, [checks.non_negative("mrr")])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range NPS scores across all channels."""
    return _run_suite(spark, data_dir, FEEDBACKS, [suites.score_range_check()])


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, max and mean MRR of the raw subscriptions."""
    return _run_suite(spark, data_dir, SUBSCRIPTIONS, checks.number_profile("mrr"))


def id_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subscription IDs in each billing system's format."""
    return _run_suite(spark, data_dir, SUBSCRIPTIONS, suites.id_format_checks())


def conditional_fill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null scores on the 'nps' channel versus all other channels."""
    return _run_suite(spark, data_dir, FEEDBACKS, suites.score_channel_checks())


def check_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each out-of-domain value in the nine categorical columns, with its row count."""
    return union_all(
        _with_table_name(
            profiles.find_domain_violations(
                read_raw(spark, data_dir, source), source.domains
            ),
            source.raw_table,
        )
        for source in SOURCES
    )


def check_future_dates(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count customer and feedback rows with `created_at` after the reporting date. This is only a warning."""
    return union_all(
        _with_table_name(
            profiles.count_future_dates(
                read_raw(spark, data_dir, source), "created_at", as_of
            ),
            source.raw_table,
        )
        for source in (CUSTOMERS, FEEDBACKS)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, blank and distinct counts and max length for every extract column."""
    return union_all(
        _with_table_name(
            profiles.column_profile(read_raw(spark, data_dir, source), source.columns),
            source.raw_table,
        )
        for source in SOURCES
    )


def row_accounting(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile rows read against rows written and rejected for each silver table."""
    return union_all(
        _with_table_name(
            removals.reconcile_row_counts(
                read_raw(spark, data_dir, source), source, as_of
            ),
            source.silver_table,
        )
        for source in SOURCES
    )


def silver_rejects(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Quarantine the rows rejected during cleaning and list them with their rejection reasons."""
    warehouse = Warehouse.at(spark, destination)

    def quarantine_source(source: Source) -> DataFrame:
        quarantined_df = removals.quarantine_rejected_rows(
            warehouse, read_raw(spark, data_dir, source), source
        )
        return _with_table_name(
            quarantined_df.select(ROW_ORDER, "reason", "superseded_by"),
            source.raw_table,
        )

    return union_all(run_concurrently(spark, quarantine_source, SOURCES))


def normalize_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair mistyped customer IDs and return every feedback record with its matching customer, if any."""
    layers = open_layers(spark, data_dir)
    return integrity.relink_feedback(layers.feedbacks, layers.customers)


def orphan_references(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return customer IDs that match no customer, with their active MRR and subscription and feedback counts."""
    layers = open_layers(spark, data_dir, as_of)
    return integrity.find_orphan_customer_ids(
        layers.customers, layers.subscriptions, layers.feedbacks
    )


def subscription_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription IDs that map to multiple raw IDs or customers once normalized across both billing systems."""
    return integrity.find_id_conflicts(read_raw(spark, data_dir, SUBSCRIPTIONS))


def customer_status_conflicts(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return customers whose account record is inconsistent with their billing data."""
    layers = open_layers(spark, data_dir, as_of)
    return integrity.find_status_conflicts(layers.customers, layers.subscriptions)


def double_billing(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return customers billed twice for the same plan, e.g. when a subscription exists in both billing systems."""
    layers = open_layers(spark, data_dir, as_of)
    return integrity.find_double_billing(layers.subscriptions, layers.as_of)
