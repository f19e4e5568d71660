"""Order-dependent calculations over sequences too large for a single task.

Spark processes each window partition in a single task. These operators range-partition the sequence into blocks,
process the blocks in parallel, and combine the results using only one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bool_or,
    coalesce,
    col,
    datediff,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)

from revlake.functions import ColumnOrName
from revlake.functions.numbers import coalesce_zero
from revlake.session import materialize


def _assign_range_blocks(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition `df` by `order` into evenly sized blocks and add the partition id as `_block`.

    Range boundaries are sampled, so the result is materialized to ensure that all consumers see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("_block", spark_partition_id())
    )


def running_totals(
    df: DataFrame, order: Sequence[Column], columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_so_far`, the cumulative sum in `order` including ties, and `<column>_overall`, the grand total."""
    blocks = _assign_range_blocks(df, order)
    preceding_window = Window.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = blocks.groupBy("_block").agg(
        *(
            F.sum(F.sum(column)).over(preceding_window).alias(f"{column}_so_far")
            for column in columns
        ),
        *(
            F.sum(F.sum(column)).over(Window.partitionBy()).alias(f"{column}_overall")
            for column in columns
        ),
    )
    block_window = Window.partitionBy("_block").orderBy(*order)
    sums = {
        f"{column}_so_far": coalesce_zero(f"{column}_so_far")
        + F.sum(column).over(block_window)
        for column in columns
    }
    return blocks.join(block_offsets, "_block").withColumns(sums).drop("_block")


def consecutive_pairs(
    df: DataFrame, key: str, order: Sequence[ColumnOrName], value: Column
) -> DataFrame:
    """Pair each row's `value` with the next value for the same key, as `(key, earlier, later)`.

    `order` must be unique within a key, and `value` must not be null. A key with n rows yields n - 1 pairs.
    """
    block_window = Window.partitionBy("_block", key).orderBy(*order)
    in_block_pairs = _assign_range_blocks(df, [key, *order]).select(
        "_block",
        key,
        lag(value).over(block_window).alias("earlier"),
        value.alias("later"),
        lead(lit(False), default=True).over(block_window).alias("_is_last"),
    )
    boundaries = in_block_pairs.groupBy("_block", key).agg(
        any_value(when(col("earlier").isNull(), col("later")), True).alias("later"),
        any_value(when(col("_is_last"), col("later")), True).alias("_last"),
    )
    cross_block_pairs = boundaries.withColumn(
        "earlier", lag("_last").over(Window.partitionBy(key).orderBy("_block"))
    )
    columns = [key, "earlier", "later"]
    return (
        in_block_pairs.select(columns)
        .union(cross_block_pairs.select(columns))
        .filter(col("earlier").isNotNull())
    )


def label_islands(
    intervals: DataFrame, key: str, start: str, end: str, max_gap_days: int
) -> DataFrame:
    """Group date intervals using gaps-and-islands, adding each island's first day as `island_start`.

    An interval joins an island if it starts at most `max_gap_days` after the latest prior end. Null ends are open-ended.
    Reduce the input to one or two intervals per key and start date first, so the number of days bounds each window.
    """
    window = Window.partitionBy(key).orderBy(start)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    is_within_gap = datediff(start, F.max(end).over(preceding_window)) <= max_gap_days
    continues_island = coalesce(
        bool_or(col(end).isNull()).over(preceding_window) | is_within_gap, lit(False)
    )
    with_starts = intervals.withColumn(
        "island_start", when(~continues_island, col(start))
    )
    return with_starts.withColumn("island_start", F.max("island_start").over(window))
