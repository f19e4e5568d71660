"""Interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), trained and applied using joins.

An interpolated log-probability decomposes into a per-token constant, the log backoff weight of each observed context,
and a gain for each observed n-gram. The model is therefore stored as one weight per n-gram, and a text's
log-probability is the sum of its n-gram weights, regardless of how they are sharded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, floor, greatest, lit, log, log2, when

from revlake.llm.tables import passing_tables, store
from revlake.llm.weight_table import MAX_HOT_ENTRIES, sum_weights
from revlake.llm.words import (
    END,
    START,
    TokenizedTexts,
    ngram_key,
    compute_ngram_keys,
    slice_batches,
)
from revlake.operators.joins import salted_join

_MIN_EXPECTED_COUNT = 2.0**-30


@dataclass(frozen=True)
class KneserNeyModel:
    """A model's `order`, its stored `entries`, and the log-probability of an unknown word in an unseen context."""

    order: int
    entries: DataFrame
    unknown: float


def train_kneser_ney(texts: DataFrame, order: int = 3) -> KneserNeyModel:
    """Train a model on the `text` column, which must be non-null. Empty input assigns every text probability 1.

    Each text is padded with enough start markers to fill the first word's context, and one end marker. All
    out-of-vocabulary words share a single additional vocabulary entry.
    """
    if not 1 <= order <= 8:
        raise ValueError("The order must lie between 1 and 8.")
    word_cols = [f"word_{i}" for i in range(order)]
    with passing_tables(texts.sparkSession) as store_temp:
        # The highest order uses raw counts; lower orders use continuation counts (distinct preceding words).
        counts = {order + 1: _extract_ngrams(texts, word_cols)}
        for n in range(order, 0, -1):
            counts[n] = store_temp(
                counts[n + 1].groupBy(*word_cols[-n:]).count(), f"counts-{n}"
            )

        unigrams = _with_discounts(counts[1])
        vocab_size, total, total_discount = unigrams.agg(
            F.count("*"), F.sum("count"), F.sum("discount")
        ).first()
        if not vocab_size:
            return KneserNeyModel(
                order,
                texts.sparkSession.range(0).selectExpr(
                    "id AS key", "0d weight", "1d heat"
                ),
                0.0,
            )
        constants = {
            "total": total,
            "left_over": total_discount / total,
            "lower": 1 / (vocab_size + 1),
        }
        unigrams = unigrams.withColumns(
            {name: lit(value) for name, value in constants.items()}
        )
        probs, entries = _interpolate_probabilities(unigrams, word_cols[-1:]), []

        for n in range(2, order + 1):
            context_cols, suffix_cols = word_cols[-n:-1], word_cols[1 - n :]
            ngrams = _with_discounts(counts[n])
            backoff = (F.sum("discount") / F.sum("count")).alias("left_over")
            contexts = store_temp(
                ngrams.groupBy(*context_cols).agg(
                    F.sum("count").alias("total"), backoff
                ),
                f"contexts-{n}",
            )
            lower_order = store_temp(probs, f"level-{n - 1}")
            context_entries = contexts.select(
                ngram_key(context_cols), log("left_over"), lit(_MIN_EXPECTED_COUNT)
            )
            grouped = (
                _entries(lower_order, suffix_cols).union(context_entries).groupBy("key")
            )
            entries.append(
                store(
                    grouped.agg(
                        F.sum("weight").alias("weight"), F.max("heat").alias("heat")
                    ),
                    "ngrams",
                )
            )

            ngrams = store_temp(
                salted_join(ngrams, contexts, context_cols, spread_by=word_cols[-1]),
                f"in-context-{n}",
            )
            lower_probs = lower_order.select(
                *suffix_cols, col("probability").alias("lower")
            )
            probs = _interpolate_probabilities(
                salted_join(ngrams, lower_probs, suffix_cols, spread_by=word_cols[-n]),
                word_cols[-n:],
            )
        entries.append(store(_entries(probs, word_cols), "ngrams"))
    return KneserNeyModel(
        order,
        reduce(DataFrame.union, entries),
        math.log(constants["left_over"] * constants["lower"]),
    )


def perplexities(
    texts: DataFrame, model: KneserNeyModel, max_hot: int = MAX_HOT_ENTRIES
) -> DataFrame:
    """Replace the `text` column, which must be non-null, with `n_tokens` and `perplexity`."""
    order = model.order

    def extract_features(batch: pa.Array) -> tuple[list, dict]:
        words = TokenizedTexts(batch)
        padded, doc_indices, positions = words.framed(
            words.keys, [START] * order, [END]
        )
        mask = positions >= -1
        return [
            (keys[mask], doc_indices[mask])
            for keys in compute_ngram_keys(padded, order)
        ], {"n_tokens": words.counts + 1}

    weight_sums = sum_weights(
        texts, model.entries, extract_features, "n_tokens long", max_hot
    )
    perplexity = exp(-col("weight") / col("n_tokens") - model.unknown)
    return weight_sums.withColumn("perplexity", perplexity).drop("weight", "found")


def discounts(counts_of_counts: dict[int, int]) -> list[float]:
    """Estimate the discounts for counts of 1, 2, and 3 or more from the number of n-grams with each count.

    Fall back to 0.5, 1 and 1.5 if sparse data makes the estimates undefined or out of range.
    """
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if all(n[1:]):
        estimated = [
            count - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
            for count in (1, 2, 3)
        ]
        if min(estimated) > 0:
            return estimated
    return [0.5, 1.0, 1.5]


def _extract_ngrams(texts: DataFrame, word_cols: list[str]) -> DataFrame:
    """Return one row per token, with the keys of the preceding tokens and the token itself in `word_cols`."""

    def generate_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            padded, _, positions = words.framed(
                words.keys, [START] * (len(word_cols) - 1), [END]
            )
            ends = np.flatnonzero(positions >= 0)
            yield pa.record_batch(
                [padded[ends - lag] for lag in reversed(range(len(word_cols)))],
                word_cols,
            )

    return texts.select("text").mapInArrow(
        generate_ngrams, ", ".join(f"{name} long" for name in word_cols)
    )


def _with_discounts(counts: DataFrame) -> DataFrame:
    """Add a `discount` column to the n-gram counts of a single order."""
    d1, d2, d3_plus = discounts(
        dict(counts.filter(col("count") <= 4).groupBy("count").count().collect())
    )
    discount = (
        when(col("count") == 1, d1).when(col("count") == 2, d2).otherwise(d3_plus)
    )
    return counts.withColumn("discount", discount)


def _interpolate_probabilities(ngrams: DataFrame, word_cols: list[str]) -> DataFrame:
    """Compute each n-gram's `probability`, `weight` (log gain over backoff) and `heat` (expected count in new text)."""
    backoff_prob = col("left_over") * col("lower")
    probability = (col("count") - col("discount")) / col("total") + backoff_prob
    expected_count = greatest(
        col("count") - 1 + col("total") * col("lower"), lit(_MIN_EXPECTED_COUNT)
    )
    bucketed_count = F.pow(2, floor(4 * log2(expected_count)) / 4)
    output_cols = {
        "probability": probability,
        "weight": log(probability / backoff_prob),
        "heat": bucketed_count,
    }
    return ngrams.withColumns(output_cols).select(*word_cols, *output_cols)


def _entries(probs: DataFrame, word_cols: list[str]) -> DataFrame:
    return probs.select(ngram_key(word_cols).alias("key"), "weight", "heat")
