"""Convert documents to distinct candidate shingle sets, with tokens sorted by ascending frequency."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from revlake.llm.jaccard.filters import SimilarityConfig
from revlake.llm.tables import Store, passing_tables, row_hash, select_texts
from revlake.llm.words import (
    to_list_array,
    mark_run_starts,
    shingle_sets,
    slice_batches,
)
from revlake.operators.joins import KeyFilter, salted_join

_TOKENS_PER_SHARD = 1_000_000
_PACKED_SHARD_SCHEMA = "shard long, owners binary, values binary"

# Sentinel owner for a token that appears in multiple documents within a batch.
_MULTIPLE_OWNERS = 0


def compute_set_memberships(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, `row_hash`, `n_shingles` and `set_key` (a 128-bit digest of its shingle set)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            with_sizes = batch.drop_columns("text").append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            yield with_sizes.append_column("set_key", _hash_sets(sets))

    texts = select_texts(docs, row_hash().alias("row_hash"))
    return texts.mapInArrow(
        hash_batches, "doc_id long, row_hash long, n_shingles long, set_key binary"
    )


def linkable_sets(
    docs: DataFrame, memberships: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return the distinct sets with enough shared tokens to be match candidates, materialised using `store`.

    Columns: `set_id`, `set_key`, `copies` (document count), `size`, `tokens` (shared tokens, rarest first) and
    `centrality`, which is highest for the set most similar to the majority of its near-duplicates.
    """
    with passing_tables(docs.sparkSession) as store_temp:
        candidates = store_temp(
            _prefilter_sets(docs, memberships, config), "screened-sets"
        )
        sets = store_temp(
            _load_token_sets(docs, candidates, config.width), "shingle-sets"
        )
        return store(_sort_tokens_by_frequency(sets, config), "linkable-sets")


def _sort_tokens_by_frequency(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep each set's shared tokens, rarest first, and add `centrality`. Drop sets below the minimum overlap."""
    postings = sets.select("set_id", explode("tokens").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    ranked = (
        salted_join(postings, shared_tokens, ["token"], "inner", spread_by="set_id")
        .repartition("set_id")
        .groupBy("set_id")
        .agg(sort_array(collect_list(struct("holders", "token"))).alias("ranked"))
    )
    median_frequency = get("ranked.holders", (size("ranked") / 2).cast("int"))
    capped_sum = aggregate(
        "ranked.holders", lit(0.0), lambda acc, freq: acc + least(freq, col("usual"))
    )
    candidates = (
        sets.drop("tokens")
        .join(ranked.withColumn("usual", median_frequency), "set_id")
        .filter(size("ranked") >= config.least_overlap(col("size")))
        .withColumns(
            {
                "tokens": col("ranked.token"),
                "centrality": capped_sum - col("size") * col("usual") / 2,
            }
        )
    )
    return candidates.drop("ranked", "usual")


def _hash_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in sets], pa.binary()
    )


def _prefilter_sets(
    docs: DataFrame, memberships: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one representative `row_hash` per set, pruning sets whose prefix contains only exclusive tokens.

    Most documents have enough exclusive tokens to be pruned using a sample of the key space. The rest remain
    candidates, so the sample fraction affects only the cost, never the result.
    """
    fraction = min(1.0, 2.5 * (101 - config.percent) / 100)
    num_tokens = memberships.agg(F.sum("n_shingles")).first()[0] or 0
    exclusive_counts = _count_exclusive_tokens(
        docs,
        config.width,
        fraction,
        shards=math.ceil(num_tokens * fraction / _TOKENS_PER_SHARD) or 1,
    )
    max_overlap = col("n_shingles") - coalesce("own_tokens", lit(0))
    distinct_sets = (
        memberships.filter(col("n_shingles") > 0)
        .groupBy("set_key", "n_shingles")
        .agg(F.min("row_hash").alias("row_hash"), count("*").alias("copies"))
    )
    is_candidate = max_overlap >= config.least_overlap(col("n_shingles"))
    return (
        distinct_sets.join(exclusive_counts, "row_hash", "left")
        .filter(is_candidate)
        .select("set_key", "row_hash", "copies")
    )


def _count_exclusive_tokens(
    docs: DataFrame, width: int, fraction: float, shards: int
) -> DataFrame:
    """Return a lower bound on the exclusive token count per `row_hash`, using the lowest `fraction` of the key space.

    Tokens are sharded by key, then the partial counts are resharded by document. Both shuffles use packed binary rows.
    Tokens are deduplicated within each batch so that frequent tokens do not cause skew. They are also truncated to
    32 bits for the shuffle; any that collide are left out of the count.
    """
    keys_per_shard = math.ceil(fraction * 2**32 / shards)

    def shard_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            tokens = np.concatenate(sets).view(np.uint64)
            owners = np.repeat(
                batch["row_hash"].to_numpy(), [len(token_set) for token_set in sets]
            )
            sampled = np.flatnonzero(tokens >> 32 < keys_per_shard * shards)
            sampled = sampled[np.argsort(tokens[sampled])]
            is_first = mark_run_starts(tokens[sampled])
            tokens = tokens[sampled][is_first]
            owners = np.where(np.roll(is_first, -1), owners[sampled], _MULTIPLE_OWNERS)[
                is_first
            ]
            yield from _pack_shards(
                (tokens >> 32) // keys_per_shard, owners, tokens
            ).to_batches()

    def count_exclusive(packed: pa.Table) -> pa.Table:
        owners, tokens = _unpack_shards(packed)
        order = np.argsort(tokens)
        is_first = mark_run_starts(tokens[order])
        owners = owners[order[is_first & np.roll(is_first, -1)]]
        owners, counts = np.unique_counts(owners[owners != _MULTIPLE_OWNERS])
        return _pack_shards(owners % shards, owners, counts)

    def sum_counts(packed: pa.Table) -> pa.Table:
        owners, counts = _unpack_shards(packed)
        row_hashes, inverse = np.unique_inverse(owners)
        return pa.table(
            {
                "row_hash": row_hashes,
                "own_tokens": np.bincount(inverse, counts).astype(np.int64),
            }
        )

    sharded_tokens = select_texts(docs, row_hash().alias("row_hash")).mapInArrow(
        shard_tokens, _PACKED_SHARD_SCHEMA
    )
    partial_counts = sharded_tokens.groupBy("shard").applyInArrow(
        count_exclusive, _PACKED_SHARD_SCHEMA
    )
    return partial_counts.groupBy("shard").applyInArrow(
        sum_counts, "row_hash long, own_tokens long"
    )


def _pack_shards(
    shards: np.ndarray, owners: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack owners and values into one binary row per shard. Sorting by owner improves shuffle compression."""
    order = np.lexsort((owners, shards))
    starts = np.flatnonzero(mark_run_starts(shards[order]))
    packed = (
        pa.array(
            [
                column[start:end].tobytes()
                for start, end in pairwise([*starts, len(order)])
            ],
            pa.binary(),
        )
        for column in (owners[order], values[order].astype(np.uint32))
    )
    return pa.table(
        [shards[order[starts]].astype(np.int64), *packed], ["shard", "owners", "values"]
    )


def _unpack_shards(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    owners, values = (
        b"".join(packed[name].to_pylist()) for name in ("owners", "values")
    )
    return np.frombuffer(owners, np.int64), np.frombuffer(values, np.uint32)


def _load_token_sets(docs: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Load each candidate set's tokens from a representative document. Set IDs are stable only once materialised."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            tokens = to_list_array(
                np.concatenate(sets), [len(token_set) for token_set in sets]
            )
            yield pa.record_batch({"set_key": _hash_sets(sets), "tokens": tokens})

    texts = KeyFilter(candidates, "row_hash", push=False)(
        select_texts(docs, row_hash().alias("row_hash"))
    ).select("text")
    sets = texts.mapInArrow(
        shingle_batches, "set_key binary, tokens array<long>"
    ).dropDuplicates(["set_key"])
    return sets.join(candidates.drop("row_hash"), "set_key").withColumns(
        {"set_id": monotonically_increasing_id(), "size": size("tokens").cast("long")}
    )
