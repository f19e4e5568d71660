"""Sum word or n-gram weights per document, using a weight table of any size.

The table is sharded by key and read through a shuffle join. Two bounded broadcast structures keep most keys out of that
join without changing its result: a map-side lookup resolves the hot keys, and a Bloom filter discards most keys that
are not in the table.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    shiftrightunsigned,
)

from revlake.llm.tables import frugally, store
from revlake.llm.words import to_list_array, slice_batches
from revlake.operators.joins import salted_join

# At 16 bytes per entry plus 8 MB for the Bloom filter, the broadcast is at most 24 MB per executor.
MAX_HOT_ENTRIES = 1 << 20
_BLOOM_INDEX_BITS = 20
_PROBE_SHIFTS = (0, 6, 12, 18)

# Maps texts to pairs of (keys, row index of each key's text), plus extra per-text columns.
FeatureExtractor = Callable[
    [pa.Array], tuple[Iterable[tuple[np.ndarray, np.ndarray]], dict[str, np.ndarray]]
]


def sum_weights(
    texts: DataFrame,
    entries: DataFrame,
    extractor: FeatureExtractor,
    extra_schema: str,
    max_hot: int = MAX_HOT_ENTRIES,
) -> DataFrame:
    """Replace `text` with the columns from `extractor`, the total `weight`, and the number of keys `found` in `entries`.

    `entries` is a stored table of `key`, `weight` and `heat`, a positive estimate of the key's lookup frequency.
    `extra_schema` is the DDL schema of the extractor's extra columns. Returns one row per row of `texts`.
    """
    is_hot = _is_hot(entries, max_hot)
    hot_entries = entries.where(is_hot).select("key", "weight").toArrow()
    lookup = (
        hot_entries["key"].to_numpy(),
        hot_entries["weight"].to_numpy(),
        _build_bloom_filter(entries.where(~is_hot)),
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(lookup)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_keys, hot_weights, bloom = broadcast_lookup.value
        hot_index = pd.Index(hot_keys)
        for batch in slice_batches(batches):
            key_groups, columns = extractor(batch["text"])
            keys, row_indices = map(np.concatenate, zip(*key_groups))
            positions = hot_index.get_indexer(keys)
            num_rows = batch.num_rows
            is_hit = positions >= 0
            pending = np.flatnonzero(~is_hit)
            pending = pending[_might_contain(bloom, keys[pending])]
            pending = pending[np.argsort(row_indices[pending], kind="stable")]
            columns |= {
                "weight": np.bincount(
                    row_indices[is_hit], hot_weights[positions[is_hit]], num_rows
                ).astype(float),
                "found": np.bincount(row_indices[is_hit], minlength=num_rows),
                "pending": to_list_array(
                    keys[pending], np.bincount(row_indices[pending], minlength=num_rows)
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | columns
            )

    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    schema = f"{passthrough_schema}, {extra_schema}, weight double, found long, pending array<long>"
    hot_sums = store(
        texts.mapInArrow(scan_partition, schema).withColumn(
            "row", monotonically_increasing_id()
        ),
        "pending-keys",
    )
    postings = hot_sums.select("row", explode("pending").alias("key"))
    joined = salted_join(
        postings,
        entries.where(~is_hot).select("key", "weight"),
        ["key"],
        "inner",
        spread_by="row",
    )
    cold_sums = joined.groupBy("row").agg(
        F.sum("weight").alias("more_weight"), F.count("*").alias("more_found")
    )
    totals = {
        name: col(name) + coalesce(f"more_{name}", lit(0))
        for name in ("weight", "found")
    }
    return (
        hot_sums.join(cold_sums, "row", "left")
        .withColumns(totals)
        .drop("pending", *cold_sums.columns)
    )


def _is_hot(entries: DataFrame, max_hot: int) -> Column:
    """Return a predicate matching at most `max_hot` of the hottest entries, using a log-scale histogram of `heat`."""
    heat_bucket = floor(4 * log2("heat"))
    is_hot, cumulative_count = lit(False), 0
    for bucket, count in sorted(
        entries.groupBy(heat_bucket).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= max_hot:
            is_hot = heat_bucket >= bucket
    return is_hot


def _build_bloom_filter(entries: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a key's high bits select a 64-bit block, and its low bits select four bits in it."""
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
    )
    block_index = (
        shiftrightunsigned("key", 64 - _BLOOM_INDEX_BITS).cast("int").alias("word")
    )
    with frugally(entries.sparkSession):
        blocks = (
            entries.groupBy(block_index).agg(bit_or(bitmask).alias("bits")).toArrow()
        )
    bloom = np.zeros(1 << _BLOOM_INDEX_BITS, np.int64)
    bloom[blocks["word"].to_numpy()] = blocks["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    blocks = bloom[keys.view(np.uint64) >> 64 - _BLOOM_INDEX_BITS]
    matches = np.ones(len(keys), np.int64)
    for shift in _PROBE_SHIFTS:
        matches &= blocks >> (keys >> shift & 63)
    return matches.astype(bool)
