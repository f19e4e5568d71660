"""Reconcile and quarantine the rows rejected during cleaning, so that every bronze row is accounted for."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, max_by, struct, when

from revlake.domain import SUBSCRIPTIONS, Source
from revlake.functions import named
from revlake.functions.business import is_active
from revlake.functions.numbers import sum_counts
from revlake.layers.silver import CLEANING
from revlake.operators.grouping import union_all
from revlake.operators.joins import salted_join
from revlake.operators.repeats import split_duplicate_candidates
from revlake.sources.extracts import ROW_ORDER
from revlake.sources.warehouse import Warehouse

SUPERSEDED = "superseded"
REJECTION_REASONS = ("null_id", SUPERSEDED, "no_customer", "bad_mrr")


def reconcile_row_counts(
    bronze: DataFrame, source: Source, as_of: date, order_col: str = ROW_ORDER
) -> DataFrame:
    """Return one row of read, written and rejected counts, attributing each rejection to the first matching rule."""
    rules = CLEANING[source]
    typed_df = rules.typed(rules.identified(bronze)).withColumn(
        "ignored", rules.on_arrival.applies()
    )
    has_active_flag = source is SUBSCRIPTIONS
    key_stats_df = typed_df.groupBy("ignored", source.key).agg(
        count("*").alias("rows"),
        max_by(rules.is_deletion(), order_col).alias("deleted"),
        max_by(is_active(as_of) if has_active_flag else lit(False), order_col).alias(
            "active"
        ),
    )

    is_eligible = ~col("ignored")
    is_written = is_eligible & ~col("deleted")
    rejected_counts = {
        rules.on_arrival.reason: sum_counts("rows", where="ignored"),
        SUPERSEDED: sum_counts(col("rows") - 1, where=is_eligible),
    }
    if rules.on_last_version:
        rejected_counts[rules.on_last_version.reason] = count_if(
            is_eligible & col("deleted")
        )
    return key_stats_df.agg(
        sum_counts("rows").alias("rows_read"),
        *(
            rejected_counts.get(reason, lit(0)).cast("long").alias(reason)
            for reason in REJECTION_REASONS
        ),
        count_if(is_written).alias("rows_written"),
        when(lit(has_active_flag), count_if(is_written & col("active"))).alias(
            "active_rows"
        ),
    )


def get_rejected_rows(
    bronze: DataFrame, source: Source, order_col: str = ROW_ORDER
) -> DataFrame:
    """Return the original bronze rows excluded from silver, with `reason` and `superseded_by` columns added.

    Rows with a unique key are evaluated without a shuffle. For duplicate keys, the max `order_col` is aggregated and
    joined back, because a window would send all versions of a hot key to one task. The join key is wrapped in a
    struct to make the join null-safe.
    """
    rules = CLEANING[source]
    join_key = struct(rules.normalize_key(source.key).alias(source.key))
    unique_df, duplicates_df = split_duplicate_candidates(
        bronze.withColumn("_record", join_key), ["_record"]
    )
    grouped = duplicates_df.filter(~rules.on_arrival.applies()).groupBy("_record")
    duplicates_df = salted_join(
        duplicates_df,
        grouped.agg(F.max(order_col).alias("_winner")),
        ["_record"],
        spread_by=order_col,
    )
    df = union_all([unique_df, duplicates_df]).withColumn(
        "_original", struct(*map(named, bronze.columns))
    )
    df = rules.typed(df)

    reason = when(rules.on_arrival.applies(), rules.on_arrival.reason)
    reason = reason.when(col(order_col) < col("_winner"), SUPERSEDED)
    if rules.on_last_version:
        reason = reason.when(rules.is_deletion(), rules.on_last_version.reason)
    rejected_df = df.withColumn("_reason", reason).filter(col("_reason").isNotNull())
    superseded_by = when(col("_reason") == SUPERSEDED, col("_winner"))
    return rejected_df.select(
        "_original.*",
        col("_reason").alias("reason"),
        superseded_by.alias("superseded_by"),
    )


def quarantine_rejected_rows(
    warehouse: Warehouse, bronze: DataFrame, source: Source, order_col: str = ROW_ORDER
) -> DataFrame:
    """Replace the table `quarantine_<source>` by the source's rejected rows, and return it."""
    table_name = f"quarantine_{source.name}"
    warehouse.replace(table_name, get_rejected_rows(bronze, source, order_col))
    return warehouse.read(table_name)
