"""Benchmark contamination detection using size-partitioned MinHash containment search and built-in Spark functions.

An item's smallest shingle hashes are a random sample of its shingles, so the fraction found in a document estimates
containment regardless of document length. Items are partitioned by size, in powers of two. Each partition's signatures
are long enough that even its largest item must match several signature hashes to reach the threshold, so there are no
false negatives. A document is sketched only for partitions whose items it is long enough to contain, and the few
candidate pairs are verified against their exact shingles.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from revlake.llm.tables import row_hash, store, select_texts, without
from revlake.operators.joins import KeyFilter, salted_join

# Number of signature hashes that the largest item in a size partition must match; smaller items must match more.
_GUARANTEED_SIGNATURE_MATCHES = 3

# Maximum number of signature entries (32 bytes each) to broadcast. Larger indexes use a shuffle join.
_MAX_BROADCAST_ENTRIES = 2_000_000


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Find documents that contain at least `percent`% of a benchmark item's distinct `shingle_size`-word shingles.

    `benchmark` has `item_id` and `text` columns. Returns one row per matching document and item: `doc_id`, `row_hash`,
    `item_id`, `item_shingles`, `shared_shingles` and `containment`. Text is tokenized into lowercase alphanumeric
    words, so case, punctuation and formatting do not affect matching.

    Texts that are null, empty or shorter than one shingle match nothing. Long texts are not truncated. The threshold
    is inclusive. Null ids are preserved, and duplicate rows in either input are reported once. Other columns are
    ignored. The result is empty if either input is empty.
    """
    if shingle_size < 1 or not 1 <= percent <= 100:
        raise ValueError(
            "Shingles have at least one word, and the containment is 1 to 100%."
        )
    items = store(
        _build_item_signatures(benchmark, shingle_size, percent), "benchmark-items"
    )
    texts = select_texts(docs, row_hash().alias("row_hash"))
    candidates = store(
        _find_candidate_pairs(texts, items, shingle_size), "contamination-candidates"
    )

    candidate_docs = (
        KeyFilter(candidates, "row_hash", push=False)(texts)
        .distinct()
        .withColumn("words", _tokenize())
    )
    candidate_docs = candidate_docs.select(
        "doc_id", "row_hash", _build_shingles(shingle_size, _join_words).alias("found")
    )
    candidate_items = salted_join(
        candidates,
        items.select("item", "item_id", "shingles", "needed"),
        ["item"],
        spread_by="row_hash",
    )
    candidate_items = candidate_items.withColumn(
        "item_shingles", size("shingles").cast("long")
    )
    candidate_items = candidate_items.withColumn("shingle", explode("shingles")).drop(
        "shingles"
    )
    return (
        candidate_docs.select(
            "doc_id", "row_hash", explode(array_distinct("found")).alias("shingle")
        )
        .join(candidate_items, ["row_hash", "shingle"])
        .groupBy("doc_id", "row_hash", "item_id", "item_shingles", "item", "needed")
        .agg(count("*").alias("shared_shingles"))
        .filter(col("shared_shingles") >= col("needed"))
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        .drop("item", "needed")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, shingle_size: int = 5, percent: int = 80
) -> DataFrame:
    """Remove the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    return without(
        docs,
        store(
            find_contamination(docs, benchmark, shingle_size, percent), "contamination"
        ),
    )


def _tokenize() -> Column:
    return regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _build_shingles(shingle_size: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine` to each sliding window of `shingle_size` tokens in the `words` column."""
    words = col("words")
    last_start = size("words") - shingle_size
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
        array().cast("array<int>")
    )
    return transform(
        starts,
        lambda start: combine(
            *(get(words, start + offset) for offset in range(shingle_size))
        ),
    )


def _build_item_signatures(
    benchmark: DataFrame, shingle_size: int, percent: int
) -> DataFrame:
    """Compute the `shingles`, size `partition` and MinHash `signature` of each benchmark `item`.

    `needed` is the minimum number of shared shingles, and `matches` is the minimum number of signature matches.
    """
    items = benchmark.select("item_id", col("text").cast("string")).distinct()
    items = items.select("item_id", _tokenize().alias("words"))
    items = items.filter(size("words") >= shingle_size).select(
        monotonically_increasing_id().alias("item"),
        "item_id",
        array_distinct(_build_shingles(shingle_size, _join_words)).alias("shingles"),
        sort_array(array_distinct(_build_shingles(shingle_size, xxhash64))).alias(
            "hashes"
        ),
    )
    num_shingles = size("shingles").cast("long")
    partition = length(F.bin(num_shingles))
    min_shared = floor((num_shingles * percent + 99) / 100)
    signature_length = (
        floor(F.pow(2, partition) * (100 - percent) / 100).cast("int")
        + _GUARANTEED_SIGNATURE_MATCHES
    )
    signature = F.slice("hashes", lit(1), signature_length)
    derived_columns = {
        "partition": partition,
        "needed": min_shared,
        "signature": signature,
    }
    return items.withColumns(
        derived_columns | {"matches": size(signature) - (num_shingles - min_shared)}
    ).drop("hashes")


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, shingle_size: int
) -> DataFrame:
    """Return the (`row_hash`, `item`) pairs where the document's sketch matches enough of the item's signature."""
    partition_stats = (
        items.groupBy("partition")
        .agg(F.min("needed"), F.max(array_max("signature")), F.sum(size("signature")))
        .collect()
    )
    min_long = lit(-(2**63))
    cutoffs = (
        when(size("words") - shingle_size + 1 >= min_shared, max_hash)
        for _, min_shared, max_hash, _ in partition_stats
    )
    max_cutoff = greatest(min_long, min_long, *cutoffs).alias("ceiling")
    sketches = (
        texts.select("row_hash", _tokenize().alias("words"))
        .select(
            "row_hash", max_cutoff, _build_shingles(shingle_size, xxhash64).alias("all")
        )
        .select("row_hash", "ceiling", explode_outer("all").alias("hash"))
        .filter(col("hash") <= col("ceiling"))
        .drop("ceiling")
    )
    index = items.select("item", "matches", explode("signature").alias("hash"))
    if (
        sum(num_entries for *_, num_entries in partition_stats)
        <= _MAX_BROADCAST_ENTRIES
    ):
        hits = sketches.join(broadcast(index), "hash")
    else:
        hits = salted_join(sketches, index, ["hash"], "inner", spread_by="row_hash")
    match_counts = hits.groupBy("row_hash", "item", "matches").agg(
        count_distinct("hash").alias("matched")
    )
    return match_counts.filter(col("matched") >= col("matches")).select(
        "row_hash", "item"
    )
