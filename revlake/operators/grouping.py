"""Helpers for multi-dimensional aggregation and reshaping."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, grouping, lit, when

from revlake.functions.numbers import sum_counts, percent


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls.

    An empty input returns a DataFrame with no rows or columns.
    """
    dfs = list(dfs) or [SparkSession.active().range(0).select()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def pad_groups(df: DataFrame, column: str, values: Iterable[str | int]) -> DataFrame:
    """Add an otherwise null row for each of `values`, so that grouping by `column` includes every value."""
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
    return union_all([df, placeholders])


def get_available_dimensions(df: DataFrame, dimensions: Sequence[str]) -> list[str]:
    """Return the `dimensions` that exist as columns in `df`."""
    return [dimension for dimension in dimensions if dimension in df.columns]


def sums_except(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Build a sum expression for every column except `keys`, preserving column names."""
    return [F.sum(column).alias(column) for column in df.columns if column not in keys]


def sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns."""
    return df.groupBy(*keys).agg(*sums_except(df, keys))


def metrics_by_dimension(
    df: DataFrame,
    dimensions: Sequence[str],
    *metrics: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute `metrics` for each value of each dimension in one pass, as `(dimension, dimension_value, ...)` rows.

    Nulls form their own group. Dimensions missing from `df` are skipped, and there is no grand total. The columns
    in `within` are added to every grouping set.
    """
    dimensions = get_available_dimensions(df, dimensions)
    if not dimensions:
        null_string = lit(None).cast("string")
        labels = null_string.alias("dimension"), null_string.alias("dimension_value")
        return df.filter(lit(False)).groupBy(*within, *labels).agg(*metrics)
    label = coalesce(
        *(when(grouping(dimension) == 0, dimension) for dimension in dimensions)
    )
    value = coalesce(*(col(dimension).cast("string") for dimension in dimensions))
    grouped = df.groupingSets(
        [[*within, dimension] for dimension in dimensions], *within, *dimensions
    )
    return grouped.agg(
        label.alias("dimension"), value.alias("dimension_value"), *metrics
    ).drop(*dimensions)


def totals_by_dimension(
    df: DataFrame,
    dimensions: Sequence[str],
    *aggregates: Column,
    within: Sequence[str] = (),
) -> DataFrame:
    """Compute sums and counts like `metrics_by_dimension`, pre-aggregating to avoid expanding each row per dimension."""
    keys = [*within, *get_available_dimensions(df, dimensions)]
    subtotals = df.groupBy(*keys).agg(*aggregates)
    return metrics_by_dimension(
        subtotals, dimensions, *sums_except(subtotals, keys), within=within
    )


def value_counts(
    df: DataFrame, column: str, count_column: str = "row_count"
) -> DataFrame:
    """Count the rows for each non-null value of `column`."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def pivot_counts(
    counts: DataFrame, index: str, column: str, values: Sequence[str], count_column: str
) -> DataFrame:
    """Pivot long-format counts into one column per value, filling missing combinations with 0.

    Unlisted values are summed into `other_<column>`, which keeps the schema fixed and preserves the totals.
    """
    aggregates = [
        sum_counts(count_column, where=col(column) == value).alias(value)
        for value in values
    ]
    is_other = ~coalesce(col(column).isin(*values), lit(False))
    return counts.groupBy(index).agg(
        *aggregates, sum_counts(count_column, where=is_other).alias(f"other_{column}")
    )


def row_percentages(pivot: DataFrame, index: str) -> DataFrame:
    """Express each cell of a pivot as a percentage of its row's total."""
    value_columns = [column for column in pivot.columns if column != index]
    row_total = sum(col(name) for name in value_columns)
    return pivot.select(
        index, *(percent(name, row_total).alias(name) for name in value_columns)
    )
