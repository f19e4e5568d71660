"""Isolate rows with duplicate keys to avoid shuffling the remaining rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from revlake.functions import unique_column_names
from revlake.operators.ranking import keep_last

# Bloom filter size in 64-bit words, capping the broadcast at about 20 MB. Each duplicate key sets three bits in one word.
_WORDS = 500_000


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those with a guaranteed unique key and duplicate candidates. Null keys are treated as equal.

    Only the keys are shuffled. Duplicate keys are broadcast as a Bloom filter, so the candidates include all duplicates
    plus false positives: about 5% at five million duplicate keys, rising beyond that. These only affect performance.

    `rows` must be deterministic, because it is read for its keys and again for each of the two results.
    """
    word_column, bits_column, count_column = unique_column_names(
        rows, "word", "marks", "count"
    )
    word_index, bitmask = _bloom_filter_position(xxhash64(*keys))
    duplicate_keys = (
        rows.groupBy(*keys)
        .agg(count("*").alias(count_column))
        .filter(col(count_column) > 1)
    )
    bloom_filter = duplicate_keys.groupBy(word_index.alias(word_column)).agg(
        bit_or(bitmask).alias(bits_column)
    )
    joined = rows.join(broadcast(bloom_filter), word_index == col(word_column), "left")
    is_candidate = coalesce(bits_column, lit(0)).bitwiseAND(bitmask) == bitmask
    return joined.filter(~is_candidate).drop(word_column, bits_column), joined.filter(
        is_candidate
    ).drop(word_column, bits_column)


def keep_last_in_place(rows: DataFrame, keys: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate a stored table like `keep_last`, scanning it three times but shuffling only duplicate candidates."""
    unique_rows, candidates = split_duplicate_candidates(rows, keys)
    return unique_rows.union(keep_last(candidates, keys, *order))


def _bloom_filter_position(key_hash: Column) -> tuple[Column, Column]:
    """Return a key's word index and bitmask. Each bit position uses six low hash bits, and the index uses the rest."""
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return pmod(shiftright(key_hash, 18), lit(_WORDS)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )
