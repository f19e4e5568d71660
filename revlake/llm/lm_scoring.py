"""Distributed training and text scoring with a log-bilinear language model.

The vocabulary is unbounded, so the model is class-factored. Each of the most frequent words has its own class, and all
others are bucketed by suffix. The network predicts a class from the preceding classes, and exact counts give the word's
probability within that class. The product is a distribution over all known words and one unknown word per suffix class.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, log10, pmod, when

from revlake.llm.log_bilinear import LogBilinear, Trainer
from revlake.llm.tables import row_hash, store, select_texts
from revlake.llm.weight_table import MAX_HOT_ENTRIES, sum_weights
from revlake.llm.words import END, TokenizedTexts, slice_batches, hash_words


@dataclass(frozen=True)
class WordClasses:
    """The keys of frequent words with dedicated classes (end marker first) and the number of suffix classes."""

    frequent: np.ndarray
    endings: int

    def examples(
        self, words: TokenizedTexts, context: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the `context` preceding classes, the target class and the document index for each token."""
        frequent_ids = pd.Index(self.frequent).get_indexer(words.keys)
        classes = np.where(
            frequent_ids >= 0,
            frequent_ids,
            len(self.frequent) + _suffix_classes(words, self.endings),
        ).astype(np.int32)
        padded, doc_indices, positions = words.framed(
            classes, [len(self.frequent) + self.endings] * context, [0]
        )
        indices = np.flatnonzero(positions >= 0)
        return (
            np.stack([padded[indices - lag] for lag in range(1, context + 1)]),
            padded[indices],
            doc_indices[indices],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: stored token `counts`, total token count, vocabulary size and the class prediction network.

    `class_masses` holds the per-class counts with add-one smoothing applied to each word, including unknown words.
    """

    counts: DataFrame
    tokens: int
    vocabulary: int
    classes: WordClasses
    class_masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    frequent: int = 384,
    suffix_buckets: int = 128,
    context: int = 2,
    dimensions: int = 16,
    steps: int = 3,
) -> LanguageModel:
    """Count all tokens in `docs` and train the network for one epoch.

    Documents are hashed into `steps` splits. For each split, every task trains a copy of the network on its partition,
    and Spark averages the parameters. Counts are exact, but the network varies slightly with input partitioning.
    For empty input, all tokens are unknown and the class distribution is uniform.
    """
    texts = select_texts(docs)
    counts = store(_count_tokens(texts, suffix_buckets), "token-counts")
    top_tokens = (
        counts.orderBy(col("key") != END, desc("count"), "key")
        .limit(frequent)
        .select("key", "count")
    )
    top_counts = dict(top_tokens.collect()) or {END: 0}
    is_frequent = col("key").isin(*top_counts)
    suffix_stats = (
        counts.groupBy(when(~is_frequent, col("ending")))
        .agg(F.sum("count"), count("*"))
        .collect()
    )
    suffix_masses = {
        bucket: num_tokens + num_words for bucket, num_tokens, num_words in suffix_stats
    }
    masses = (
        np.array(
            [
                *top_counts.values(),
                *(suffix_masses.get(bucket, 0) for bucket in range(suffix_buckets)),
            ],
            float,
        )
        + 1
    )

    classes = WordClasses(np.array(list(top_counts)), suffix_buckets)
    network = LogBilinear(masses, context, dimensions)
    for step in range(steps):
        network.parameters = _train_step(
            texts.where(pmod(row_hash(), lit(steps)) == step), classes, network, step
        )
    num_tokens, vocab_size = (
        sum(row[column] for row in suffix_stats) for column in (1, 2)
    )
    return LanguageModel(counts, num_tokens, vocab_size, classes, masses, network)


def score_texts(
    docs: DataFrame, model: LanguageModel, max_hot: int = MAX_HOT_ENTRIES
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

    `score` is the text's log10 probability under the model, and `base_score` is the same under a unigram model with
    add-one smoothing. Null or empty text is scored as a single end token, and long texts are not truncated. Null IDs,
    duplicate IDs and duplicate rows get no special handling. Other columns are ignored, and empty input produces
    empty output.
    """
    classes = model.classes
    network = model.network
    log_masses = np.log(model.class_masses)

    def extract_features(texts: pa.Array) -> tuple[list, dict]:
        words = TokenizedTexts(texts)
        contexts, targets, doc_indices = classes.examples(words, network.context)
        scores = (
            network.log_probabilities(contexts, targets) - log_masses[targets]
        ) / math.log(10)
        keys, _, _ = words.framed(words.keys, after=[END])
        return [(keys, doc_indices)], {
            "n_tokens": words.counts + 1,
            "class_score": np.bincount(doc_indices, scores),
        }

    entries = model.counts.select(
        "key", log10(col("count") + 1).alias("weight"), col("count").alias("heat")
    )
    return sum_weights(
        select_texts(docs),
        entries,
        extract_features,
        "n_tokens long, class_score double",
        max_hot,
    ).select(
        "doc_id",
        "n_tokens",
        col("found").alias("n_known"),
        (
            col("weight")
            - col("n_tokens") * math.log10(model.tokens + model.vocabulary + 1)
        ).alias("base_score"),
        (col("weight") + col("class_score")).alias("score"),
    )


def _suffix_classes(words: TokenizedTexts, suffix_buckets: int) -> np.ndarray:
    return hash_words([word[-2:] for word in words.vocabulary]) % suffix_buckets


def _count_tokens(texts: DataFrame, suffix_buckets: int) -> DataFrame:
    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"])
            columns = (
                (words.keys, END),
                (_suffix_classes(words, suffix_buckets), 0),
                (np.bincount(words.codes), batch.num_rows),
            )
            yield pa.record_batch(
                [np.append(*column) for column in columns], ["key", "ending", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_batch_tokens, "key long, ending long, count long"
    )
    return partial_counts.groupBy("key").agg(
        F.min("ending").alias("ending"), F.sum("count").alias("count")
    )


def _train_step(
    texts: DataFrame, classes: WordClasses, network: LogBilinear, step: int
) -> np.ndarray:
    """Train a copy of the network on each partition and return the mean parameters, weighted by token count."""
    column_names = ["place", "value", "tokens"]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = copy.deepcopy(network)
        num_tokens = 0
        trainer = Trainer(
            local_network,
            rate=0.1 / (step + 1),
            seed=[step, TaskContext.get().partitionId()],
        )
        for batch in slice_batches(batches):
            contexts, targets, _ = classes.examples(
                TokenizedTexts(batch["text"]), local_network.context
            )
            trainer.learn(contexts, targets)
            num_tokens += len(targets)
        if num_tokens:
            size = len(local_network.parameters)
            yield pa.record_batch(
                [np.arange(size), local_network.parameters, np.full(size, num_tokens)],
                column_names,
            )

    partition_params = texts.select("text").mapInArrow(
        train_partition, "place long, value float, tokens long"
    )
    weighted_mean = (
        F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    ).alias("value")
    mean_params = (
        partition_params.groupBy("place").agg(weighted_mean).toArrow().sort_by("place")
    )
    return (
        mean_params["value"].to_numpy().astype(np.float32)
        if mean_params.num_rows
        else network.parameters
    )
