"""Mix sources to target weights using systematic sampling.

Each source's documents are mapped to consecutive intervals whose lengths equal their expected copy counts. The
intervals are shifted by a single random offset, and a document is sampled once per integer in its interval. Its copy
count is therefore the expected count rounded up or down. Documents are sorted by size, so a source's sampled word
count differs from its target by less than the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from revlake.functions import named, unique_column_names
from revlake.llm.prefix_sums import hash_range, with_prefix_sum
from revlake.llm.tables import row_hash, store
from revlake.llm.words import WORD_PATTERN
from revlake.operators.joins import salted_join
from revlake.operators.sequences import running_totals

# Sum expected copy counts as decimals so that interval boundaries do not depend on summation order.
_COPIES_TYPE = "decimal(36,15)"

# Broadcast source names and sampling rates up to this size; above it, fall back to a shuffle join.
_MAX_BROADCAST_BYTES = 16 << 20


def word_count() -> Column:
    """Return a document's size in words, or 0 for null text."""
    return coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Compute and materialize `source_size`, the total word count of each `source` (including null)."""
    return store(
        docs.groupBy("source").agg(F.sum(word_count()).alias("source_size")),
        "source-sizes",
    )


def with_cycling_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add `weight` by assigning `weights` round-robin to the sources, sorted by code point with nulls last."""
    ranked = running_totals(
        sources.withColumn("sources", lit(1)),
        [col("source").asc_nulls_last()],
        ["sources"],
    )
    index = ((col("sources_so_far") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        get(lit([float(weight) for weight in weights]), index).alias("weight")
    )


def with_targets(
    sources: DataFrame, fraction: float = 1.0, max_epochs: float = 3.0
) -> DataFrame:
    """Add `target` by allocating `fraction` of the total `source_size` across sources in proportion to `weight`.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed until no target
    exceeds its cap. Each iteration is a single aggregation, so there is no limit on the number of sources. A null
    weight is treated as 0.
    """
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * fraction
            - F.sum(when(is_capped, col("source_size")).otherwise(0)) * max_epochs,
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return sources.withColumn("target", least(cap, weight * words_per_weight))
        words_per_weight = remaining_words / uncapped_weight


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add each row's `size`, its source's `source_size` and `target`, and the number of `copies` to sample.

    A null source is treated as its own source. Sources that are missing from `targets` or have no words get zero
    copies. Null and empty texts have size 0 and are sampled at their source's rate. Ties on size are broken by a hash
    of id and text, so the result is deterministic for the given rows and `seed`. Duplicate rows are sampled
    individually. Input columns are preserved, except that the four new columns overwrite any with the same name.
    Empty input produces empty output.
    """
    plan_df, output_exprs = _plan_sampling(docs, targets, seed)
    passthrough_cols = docs.drop(*output_exprs).columns
    return plan_df.select(
        *map(named, passthrough_cols),
        *(expr.alias(name) for name, expr in output_exprs.items())
    )


def mix_corpus(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Build the mixed corpus by repeating each row of `docs`, unchanged, according to its `with_copies` count."""
    plan_df, output_exprs = _plan_sampling(docs, targets, seed)
    (copy_col,) = unique_column_names(plan_df, "copy")
    repeats = explode(array_repeat(lit(0), output_exprs["copies"].cast("int")))
    return plan_df.withColumn(copy_col, repeats).select(*map(named, docs.columns))


def _plan_sampling(
    docs: DataFrame, targets: DataFrame, seed: int
) -> tuple[DataFrame, dict[str, Column]]:
    """Return `docs` with temporary columns, and expressions on them for `size`, `source_size`, `target` and `copies`."""
    temp_cols = unique_column_names(
        docs,
        "group",
        "size",
        "block",
        "order",
        "source_size",
        "target",
        "expected",
        "before",
    )
    (
        group_key,
        size,
        bucket,
        sort_key,
        source_size,
        target,
        expected_copies,
        prefix_sum,
    ) = temp_cols
    source = coalesce(concat(lit("="), col("source").cast("string")), lit(""))

    rates = targets.select(
        source.alias(group_key),
        col("source_size").alias(source_size),
        col("target").alias(target),
    )
    df = docs.withColumns(
        {
            group_key: source,
            size: word_count(),
            sort_key: xxhash64(row_hash(), lit(seed)),
        }
    )
    if (
        rates.agg(F.sum(octet_length(group_key) + 64)).first()[0] or 0
    ) <= _MAX_BROADCAST_BYTES:
        df = df.join(broadcast(rates), group_key, "left")
    else:
        df = salted_join(df, rates, [group_key], spread_by=sort_key)

    rate = coalesce(try_divide(target, source_size), lit(0.0)).cast(_COPIES_TYPE)
    df = df.withColumns(
        {expected_copies: rate, bucket: hash_range(docs.sparkSession, col(sort_key))}
    )
    offset = (pmod(xxhash64(group_key, lit(seed)), lit(10**9)) / 10**9).cast(
        _COPIES_TYPE
    )
    start = (col(prefix_sum) + offset).cast(_COPIES_TYPE)
    copies = (floor(start + col(expected_copies)) - floor(start)).cast("long")
    output_exprs = {
        "size": col(size),
        "source_size": col(source_size),
        "target": col(target),
        "copies": copies,
    }
    return (
        with_prefix_sum(
            df, group_key, [size, bucket, sort_key], expected_copies, prefix_sum
        ),
        output_exprs,
    )
