"""Prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright

from revlake.functions import unique_column_names


def hash_range(spark: SparkSession, hash_value: Column) -> Column:
    """Bucket 64-bit hashes into ordered ranges, roughly one per shuffle partition."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return shiftright(hash_value, 64 - num_partitions.bit_length())


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value_col` within each `group_col` group.

    `order_cols` is ordered from coarsest to finest, and none of the columns may be null. The window is partitioned by
    the group and all but the last order column. Each block's offset is computed recursively from the block totals.
    """
    *block_cols, sort_col = order_cols
    preceding = (
        Window.partitionBy(group_col, *block_cols)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summed = df.withColumn(
        output_col, coalesce(F.sum(value_col).over(preceding), lit(0))
    )
    if not block_cols:
        return summed
    (offset_col,) = unique_column_names(summed, "carried")
    dtype = df.schema[value_col].dataType
    block_totals = df.groupBy(group_col, *block_cols).agg(
        F.sum(value_col).cast(dtype).alias(value_col)
    )
    offsets = with_prefix_sum(
        block_totals, group_col, block_cols, value_col, offset_col
    )
    total = col(output_col).cast(dtype) + col(offset_col).cast(dtype)
    return (
        summed.join(offsets.drop(value_col), [group_col, *block_cols])
        .withColumn(output_col, total.cast(dtype))
        .drop(offset_col)
    )
