"""Data profiling for raw tables: column statistics and unexpected values."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    length,
    lit,
    struct,
    when,
)

from revlake.functions.numbers import sum_counts
from revlake.functions.parsing import parse_date
from revlake.functions.text import is_blank
from revlake.operators.grouping import pad_groups
from revlake.quality.checks import is_outside


def find_domain_violations(
    df: DataFrame, domains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return each value outside its column's allowed set, including null, with its row count."""
    exprs = [
        when(
            is_outside(name, allowed),
            struct(lit(name).alias("column_name"), col(name).alias("bad_value")),
        )
        for name, allowed in domains.items()
    ]
    violations_df = df.select(explode(array(*exprs)).alias("cell")).filter(
        col("cell").isNotNull()
    )
    return violations_df.groupBy("cell.column_name", "cell.bad_value").agg(
        count("*").alias("row_count")
    )


def count_future_dates(df: DataFrame, column: str, as_of: date) -> DataFrame:
    """Return one row counting dates after `as_of` and unparseable dates. Informational only; no rows are dropped."""
    parsed_df = df.select(col(column).alias("text"), parse_date(column).alias("day"))
    future_count = count_if(col("day") > lit(as_of))
    return parsed_df.agg(
        future_count.alias("future_rows"),
        (count("text") - count("day")).alias("unreadable_rows"),
        F.max("day").alias("latest_date"),
        (future_count == 0).alias("passed"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null, blank and exact distinct counts and max length for each string column in a single scan."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    value_counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        count("*").alias("rows")
    )
    return (
        pad_groups(value_counts_df, "column_name", columns)
        .groupBy("column_name")
        .agg(
            sum_counts("rows").alias("row_count"),
            sum_counts("rows", where=isnull("value")).alias("null_count"),
            sum_counts("rows", where=is_blank("value")).alias("blank_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).cast("long").alias("max_length"),
        )
    )
