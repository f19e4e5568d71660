"""Lexicon-based toxicity scoring: a text's score comes from its summed term weights, normalized by length.

A small built-in lexicon works without labels. With labels, training learns additional terms in any language, updates
the built-in weights, and calibrates the score.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    arrow_udf,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    size,
    split,
    xxhash64,
)

from revlake.functions import named, unique_column_names
from revlake.llm.lexicon import LexiconMatcher, fold
from revlake.llm.tables import passing_tables, sample_labelled, select_texts

THRESHOLD = 0.7

# Common English insults, each with the probability that it is used as an insult.
INSULTS = {
    "asshole": 0.95,
    "bastard": 0.8,
    "bitch": 0.9,
    "dumbass": 0.95,
    "fuck you": 0.99,
    "go to hell": 0.9,
    "idiot": 0.9,
    "idiots": 0.9,
    "imbecile": 0.9,
    "jerk": 0.6,
    "kill yourself": 0.99,
    "moron": 0.9,
    "morons": 0.9,
    "piece of shit": 0.99,
    "scum": 0.8,
    "shut up": 0.5,
    "stupid": 0.6,
}

# Harmless phrases containing a word that is otherwise an insult.
EXCEPTION_PHRASES = (
    "bastard sword",
    "clean and jerk",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Priors: the expected number of out-of-lexicon insults in the toxic examples, and the probability that a text
# containing an insult is labelled toxic.
_EXPECTED_INSULTS = 30
_P_TOXIC_GIVEN_INSULT = 0.95

# Terms whose insult probability does not exceed this are pruned from the lexicon.
_MIN_WEIGHT = 1e-3

# Avoids log(0) for texts with no matching terms.
_MIN_DENSITY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """Normalized terms with their weights, normalized exception phrases, and calibration parameters.

    A text's density is the sum of its weights divided by `(1 + words / 100) ** length_power`. Its odds of being toxic
    are `exp(intercept) * density ** slope`, and the score equals `THRESHOLD` at even odds.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...]
    length_power: float = 0.5
    slope: float = 2.0
    intercept: float = 1.0

    @classmethod
    def of(
        cls,
        weights: Mapping[str, float] = INSULTS,
        exceptions: Sequence[str] = EXCEPTION_PHRASES,
    ) -> "ToxicityModel":
        """Build a model from raw terms and exception phrases, normalizing both."""
        return cls(
            {fold(term): weight for term, weight in weights.items()},
            tuple(map(fold, exceptions)),
        )

    def measure(self, text: Column) -> Column:
        """Return a struct with the text's total term weight (`weight`) and word count (`words`)."""
        weights = dict(self.weights)
        exceptions = self.exceptions

        @arrow_udf("struct<weight: double, words: long>")
        def compute_text_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = LexiconMatcher(weights, exceptions)
            for texts in batches:
                normalized_docs = (fold(text.as_py() or "") for text in texts)
                rows = [
                    (matcher.weigh(doc), doc.count(" ") + bool(doc))
                    for doc in normalized_docs
                ]
                yield pa.array(
                    rows, pa.struct({"weight": pa.float64(), "words": pa.int64()})
                )

        return compute_text_stats(text.cast("string"))

    def score(self, stats: Column) -> Column:
        """Convert the output of `measure` to a score between 0 and 1."""
        density = (
            stats["weight"] / F.pow(1 + stats["words"] / 100, self.length_power)
            + _MIN_DENSITY
        )
        odds = (
            math.exp(self.intercept)
            * F.pow(density, self.slope)
            * THRESHOLD
            / (1 - THRESHOLD)
        )
        return odds / (1 + odds)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` (1 if score >= `THRESHOLD`), `weight` and `words` for each row of `docs`.

    The score depends only on the text. Null or empty texts get the lowest score, and long texts are not truncated.
    Null ids, duplicate ids and duplicate rows are scored normally. Other columns are ignored, and empty input gives
    empty output.
    """
    doc_stats = select_texts(docs).select(
        "doc_id", model.measure(col("text")).alias("measured")
    )
    score = model.score(col("measured"))
    predicted = (score >= THRESHOLD).cast("int")
    return doc_stats.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "measured.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter `docs` to rows scoring below `THRESHOLD`, preserving all columns. Requires no shuffle."""
    (stats_col,) = unique_column_names(docs, "measured")
    filtered = docs.withColumn(stats_col, model.measure(col("text"))).filter(
        model.score(col(stats_col)) < THRESHOLD
    )
    return filtered.select(*map(named, docs.columns))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_labelled: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most `max_labelled` documents that have a `toxic` label of 0 or 1 in `labels`.

    The lexicon combines the terms of `base_model` (the built-in ones by default) with terms learned from the examples.
    Null labels are ignored, and an id with conflicting labels counts as toxic. Returns `base_model` unless both classes
    are present.
    """
    base_model = base_model or ToxicityModel.of()
    doc_labels = (
        labels.groupBy("doc_id").agg(bool_or(col("toxic") == 1).alias("toxic")).dropna()
    )
    with passing_tables(docs.sparkSession) as store_temp:
        examples = store_temp(
            _folded(sample_labelled(docs, doc_labels, max_labelled)), "examples"
        )
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return base_model
        base_rate = min(class_counts[True] / sum(class_counts.values()), 0.5)
        return _fit_model(
            base_model,
            examples,
            store_temp(_count_document_frequencies(examples), "sightings"),
            base_rate,
        )


def _fit_model(
    base_model: ToxicityModel,
    examples: DataFrame,
    doc_freqs: DataFrame,
    base_rate: float,
) -> ToxicityModel:
    """Estimate term weights from `doc_freqs`, then calibrate the score. `base_rate` is the toxic class prior."""
    toxic_llr = math.log(_P_TOXIC_GIVEN_INSULT / base_rate)
    clean_llr = math.log((1 - base_rate) / (1 - _P_TOXIC_GIVEN_INSULT))
    default_prior = math.log(
        _EXPECTED_INSULTS
        / max(doc_freqs.filter("in_toxic > 0").count(), 100 * _EXPECTED_INSULTS)
    )
    max_log_odds = (
        default_prior
        + toxic_llr * col("in_toxic")
        - clean_llr * greatest(col("in_clean") - 1, lit(0))
    )
    is_informative = (col("in_toxic") > 1) & (max_log_odds > _logit(_MIN_WEIGHT))
    term_counts = doc_freqs.filter(
        is_informative | col("word").isin(*base_model.weights)
    ).collect()

    def fit_lexicon(held_out_toxic: int = 0, held_out_clean: int = 0) -> ToxicityModel:
        """Weight each term by its posterior probability of being an insult, after subtracting the held-out counts."""
        weights = dict(base_model.weights)
        for word, n_toxic, n_clean in term_counts:
            if word in base_model.weights or n_toxic - held_out_toxic > 1:
                prior = (
                    _logit(base_model.weights[word])
                    if word in base_model.weights
                    else default_prior
                )
                log_odds = (
                    prior
                    + toxic_llr * max(n_toxic - held_out_toxic, 0)
                    - clean_llr * max(n_clean - held_out_clean, 0)
                )
                weights[word] = float(_sigmoid(log_odds))
        return replace(
            base_model,
            weights={
                word: weight for word, weight in weights.items() if weight > _MIN_WEIGHT
            },
        )

    # Use leave-one-out weights so that each example is measured like unseen text.
    toxic = examples.filter("toxic").select(
        "toxic", fit_lexicon(held_out_toxic=1).measure(col("text")).alias("measured")
    )
    clean = examples.filter("NOT toxic").select(
        "toxic", fit_lexicon(held_out_clean=1).measure(col("text"))
    )
    weight = F.round("measured.weight", 3).alias("weight")
    histogram = toxic.union(clean).groupBy("toxic", weight, "measured.words").count()
    return _calibrate(
        fit_lexicon(),
        histogram.toArrow().sort_by(
            [(name, "ascending") for name in histogram.columns]
        ),
    )


def _folded(examples: DataFrame) -> DataFrame:
    @arrow_udf("string")
    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fold(text.as_py()) for text in texts), pa.string())

    return examples.select("toxic", normalize_texts("text").alias("text"))


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples that contain each `word`.

    Duplicates and shared passages are not independent evidence, so `in_toxic` is capped at both the number of distinct
    preceding words and the number of distinct following words.
    """
    words = col("words")
    prev_words = array_prepend(words, "")
    next_words = F.slice(words, lit(2), size(words))
    contexts = arrays_zip(
        prev_words.alias("before"), words.alias("word"), next_words.alias("after")
    )
    tokenized = examples.select(
        "toxic", xxhash64("text").alias("example"), split("text", " ").alias("words")
    )
    capped_count = least(
        *(count_distinct(xxhash64(column)) for column in ("example", "before", "after"))
    )
    toxic = (
        tokenized.filter("toxic")
        .select("example", inline(contexts))
        .groupBy("word")
        .agg(capped_count.alias("in_toxic"))
    )
    clean = tokenized.filter("NOT toxic").select(
        explode(array_distinct(words)).alias("word")
    )
    clean = clean.groupBy("word").agg(count("*").alias("in_clean"))
    return toxic.join(clean, "word", "full").filter(col("word") != "").fillna(0)


def _calibrate(model: ToxicityModel, histogram: pa.Table) -> ToxicityModel:
    """Fit slope and intercept by logistic regression, regularized towards `model`, and pick the best length power."""
    labels, weights, word_counts, counts = (
        column.to_numpy().astype(float) for column in histogram.columns
    )
    prior = np.array([model.slope, model.intercept])
    candidates = []
    for power in (0.25, 0.5, 1.0):
        features = np.stack(
            [
                np.log(weights / (1 + word_counts / 100) ** power + _MIN_DENSITY),
                np.ones(len(labels)),
            ]
        )
        coefs = np.zeros(2)
        for _ in range(30):
            probs = _sigmoid(coefs @ features)
            hessian = (features * counts * probs * (1 - probs)) @ features.T + np.eye(2)
            coefs += np.linalg.solve(
                hessian, features @ (counts * (labels - probs)) + prior - coefs
            )
        candidates.append(
            (
                counts @ np.logaddexp(0, (1 - 2 * labels) * (coefs @ features)),
                power,
                *coefs.tolist(),
            )
        )
    _, power, slope, intercept = min(candidates)
    return (
        replace(model, length_power=power, slope=slope, intercept=intercept)
        if slope > 0
        else model
    )


def _logit(probability: float) -> float:
    clipped = min(max(probability, 1e-6), 1 - 1e-6)
    return math.log(clipped / (1 - clipped))


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
