"""Deduplication, top-N selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    rank,
    row_number,
)

from revlake.functions import ColumnOrName


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row in `order`. Null keys form one group.

    Spark applies the limit both before and after the shuffle, so a hot key shuffles only one row per input task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        rows.withColumn("_place", row_number().over(window))
        .filter(col("_place") == 1)
        .drop("_place")
    )


def keep_last(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `order` values. Nulls rank lowest."""
    return keep_first(rows, keys, [desc_nulls_last(column) for column in order])


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top `n` rows per group, numbered in `position`. Each input task shuffles at most `n` rows per group."""
    numbered = rows.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return numbered.filter(col("position") <= n).withColumn(
        "position", col("position").cast("long")
    )


def ranked(summary: DataFrame, *order: Column, within: Sequence[str] = ()) -> DataFrame:
    """Sort a summary with one row per category and add its rank as `position`. Ties share the same rank."""
    position = rank().over(Window.partitionBy(*within).orderBy(*order)).cast("long")
    return summary.withColumn("position", position).orderBy(*within, "position")


def rank_by_count(counts: DataFrame, count_column: str) -> DataFrame:
    """Rank categories by descending count, as an alternative to `ranked` for high-cardinality data.

    Only distinct counts are ranked in a single task and broadcast. For n counted rows, there are fewer than sqrt(2n).
    """
    preceding_window = Window.orderBy(desc(count_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = counts.groupBy(count_column).agg(
        (coalesce(F.sum(count("*")).over(preceding_window), lit(0)) + 1).alias(
            "position"
        )
    )
    return (
        counts.join(broadcast(ranks), count_column)
        .select(*counts.columns, "position")
        .orderBy("position")
    )
