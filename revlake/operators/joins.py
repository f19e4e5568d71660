"""Joins for large tables with skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from revlake.functions import named, unique_column_names
from revlake.operators.ranking import keep_last

# At eight bytes per key, this caps the broadcast key set at 32 MB.
MAX_BROADCAST_KEYS = 4_000_000

# Maximum number of keys in a scan predicate. They are split into IN lists short enough for per-value pushdown.
MAX_PUSHED_KEYS = 200
_IN_LIST_CHUNK_SIZE = 10

# Sampling rate (one in N rows) for hot key detection, and the target number of rows per salt.
_SAMPLE_ONE_IN = 100
_ROWS_PER_SALT = 5_000

# Limit the size of the hot key broadcast and the number of rows added by salting. Any remaining key has under 0.5% of
# the rows and is joined unsalted; adaptive query execution (AQE) handles any residual skew.
_MAX_SALTED_KEYS = 200
_MAX_SALTS = 4_000

_KEY_HASH = "_key_hash"


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str,
) -> DataFrame:
    """Left or inner join `rows`, which may have skewed keys, to a `table` with few rows per key.

    A hot key's rows are salted by `spread_by`, a column that varies within a key such as a row id, and its rows in
    `table` are replicated once per salt. AQE alone detects this skew late, because it measures bytes and hot key rows
    compress very well. Spark still measures `table` and broadcasts it if it is small enough.

    `rows` must be deterministic, because it is read again to sample its keys.
    """
    key_hash, salt, salts = unique_column_names(rows, "key_hash", "salt", "salts")
    left, right = (side.withColumn(key_hash, xxhash64(*keys)) for side in (rows, table))
    hot_keys = broadcast(_find_hot_keys(rows, keys, spread_by).toDF(key_hash, salts))
    num_salts = coalesce(salts, lit(1))
    left = left.join(hot_keys, key_hash, "left").withColumn(
        salt, pmod(xxhash64(spread_by), num_salts)
    )
    right = right.join(hot_keys, key_hash, "left").withColumn(
        salt, explode(sequence(lit(0), num_salts - 1))
    )
    right_columns = [column for column in table.columns if column not in keys]
    # Putting the hash first speeds up sorting on string keys. For 64-bit keys it would only add overhead.
    hash_prefix = (
        [] if all(dict(rows.dtypes)[key] == "bigint" for key in keys) else [key_hash]
    )
    return left.join(right, [*hash_prefix, *keys, salt], how).select(
        *map(named, rows.columns + right_columns)
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str], spread_by: str) -> DataFrame:
    """Return the hash and salt count of keys that need multiple salts. This affects performance, not correctness.

    Unlike `sample`, hash-based sampling is deterministic across task retries and is pushed down towards the scan.
    """
    sampled = rows.filter(pmod(xxhash64(spread_by), lit(_SAMPLE_ONE_IN)) == 0)
    num_salts = least(
        ceil(count("*") * _SAMPLE_ONE_IN / _ROWS_PER_SALT), lit(_MAX_SALTS)
    )
    hot_keys = (
        sampled.groupBy(xxhash64(*keys).alias("key_hash"))
        .agg(num_salts.alias("salts"))
        .filter(col("salts") > 1)
    )
    return hot_keys.orderBy(desc("salts"), "key_hash").limit(_MAX_SALTED_KEYS)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    event_id: str,
    event_day: str,
    state_day: str,
    tie_break: str,
) -> DataFrame:
    """Join each event to the latest state for its key on or before the event date, with nulls if there is no match.

    Same-day states are resolved by the highest `tie_break`. Both sides are first deduplicated by key and day, so the
    forward-fill window is bounded by the number of days and each event matches at most one state.
    """
    state_columns = [column for column in states.columns if column != key]
    changes = keep_last(
        states.filter(col(state_day).isNotNull()), [key, state_day], tie_break
    )
    changes = changes.select(
        key, col(state_day).alias(event_day), struct(*state_columns).alias("_change")
    )
    timeline = changes.unionByName(
        events.select(key, event_day).distinct(), allowMissingColumns=True
    )

    is_event = col("_change").isNull()
    fill_window = (
        Window.partitionBy(key)
        .orderBy(event_day, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_states = timeline.withColumn(
        "_state", last("_change", ignorenulls=True).over(fill_window)
    ).filter(is_event)
    return salted_join(
        events,
        as_of_states.select(key, event_day, "_state.*"),
        [key, event_day],
        spread_by=event_id,
    )


class KeyFilter:
    """Filter large tables to the keys in a batch of changes.

    Up to `MAX_PUSHED_KEYS` keys are pushed down as a predicate, so only matching pages are read from a Parquet table
    sorted by the key. Up to `MAX_BROADCAST_KEYS` are broadcast, so the table is scanned but not shuffled. Larger sets
    use a shuffle join. Both joins match on 64-bit key hashes to limit the broadcast size, so a rare hash collision
    can include all rows of a key that is not in the batch.

    Pass a known upper bound as `at_most` to skip counting `batch`. With `push=False`, no keys are collected up front.
    """

    def __init__(
        self, batch: DataFrame, key: str, at_most: int | None = None, push: bool = True
    ):
        batch_size = batch.count() if at_most is None else at_most
        self._condition = None
        if push and batch_size <= MAX_PUSHED_KEYS:
            self._condition = _chunked_isin(
                key, {value for (value,) in batch.select(key).collect()}
            )
        self._matches = xxhash64(key).eqNullSafe(col(_KEY_HASH))
        hashes = batch.select(xxhash64(key).alias(_KEY_HASH))
        self._hashes = (
            broadcast(hashes) if batch_size <= MAX_BROADCAST_KEYS else hashes.distinct()
        )

    def __call__(self, table: DataFrame) -> DataFrame:
        """Return the rows whose key is in the batch."""
        if self._condition is not None:
            return table.filter(self._condition)
        return table.join(self._hashes, self._matches, "left_semi")

    def others(self, table: DataFrame) -> DataFrame:
        """Return the rows that the filter does not match."""
        if self._condition is not None:
            return table.filter(~coalesce(self._condition, lit(False)))
        return table.join(self._hashes, self._matches, "left_anti")


def _chunked_isin(key: str, values: set) -> Column:
    """Build an OR of short IN lists. Parquet skips pages by value for short lists, but only by range for long ones."""
    non_null = sorted(values - {None})
    predicates = (
        col(key).isin(non_null[start : start + _IN_LIST_CHUNK_SIZE])
        for start in range(0, len(non_null), _IN_LIST_CHUNK_SIZE)
    )
    return reduce(or_, predicates, isnull(key) if None in values else lit(False))
