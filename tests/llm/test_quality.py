import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from revlake.llm.kneser_ney import discounts, perplexities, train_kneser_ney
from revlake.llm.quality import classify_quality, sample_trusted_texts
from revlake.llm.tables import read_table, select_texts
from tests.llm.corpus import documents, make_edge_case_rows, tokenize
from tests.support import collect_sorted_rows, sample_dir


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = [0, *discounts(Counter(counts.values()))]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [" start"] * (self.order - 1) + tokenize(text) + [" end"]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        next_counts = self.followers.get(ngram[:-1])
        discount = self.discounts[len(ngram)]
        if not next_counts:
            return self.probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(n, 3)] for n in next_counts.values())
        return (
            count - discount[min(count, 3)] + backoff_mass * self.probability(ngram[1:])
        ) / sum(next_counts.values())

    def perplexity(self, text):
        ngrams = self.ngrams(text)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


@pytest.mark.parametrize("order, max_hot", [(3, 10**6), (3, 60), (4, 0), (1, 5)])
def test_perplexities_match_reference_regardless_of_hot_key_limit(
    spark, order, max_hot
):
    rng = Random(order)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(40)))
        for _ in range(160)
    ]
    reference = ReferenceKneserNeyModel(texts[:100], order)
    context = ("w1", "w2", "w1")[: order - 1]
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.followers[()], "new"]
    ) == pytest.approx(1)

    docs_df = select_texts(documents(spark, enumerate(texts)))
    actual_df = perplexities(
        docs_df, train_kneser_ney(docs_df.filter("doc_id < 100"), order), max_hot
    )
    expected = dict(enumerate(map(reference.perplexity, texts)))
    assert dict(
        collect_sorted_rows(actual_df, "doc_id", "perplexity")
    ) == pytest.approx(expected)


def test_discounts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx([0.5, 1.4, 2.0])
    assert (
        discounts({1: 100, 2: 1, 3: 90, 4: 1}) == discounts({1: 3}) == [0.5, 1.0, 1.5]
    )


def test_threshold_is_per_language_and_keeps_ties(spark):
    model = train_kneser_ney(documents(spark, [(0, "a b c d")]))
    texts_by_lang = {
        "en": ["a b c d", "a b c x", "a b c x", "x x x x"],
        None: ["a x x x", "x x x x"],
        "fr": [""],
    }
    rows = [
        (doc_id, text, lang)
        for lang, texts in texts_by_lang.items()
        for doc_id, text in enumerate(texts)
    ]
    classified_df = classify_quality(documents(spark, rows), model, keep_share=0.5)
    assert collect_sorted_rows(classified_df.filter("NOT keep"), "lang", "doc_id") == [
        (None, 1),
        ("en", 3),
        ("fr", 0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels_df = spark.createDataFrame(
        [(1, 1), (4, None), (5, 1), (5, 0), (6, 1), (None, 1)],
        "doc_id long, quality int",
    )
    trusted_df = sample_trusted_texts(odd_docs, labels_df)
    assert (
        trusted_df.count(),
        sample_trusted_texts(odd_docs, labels_df, max_trusted=0).count(),
    ) == (3, 0)
    classified_rows = classify_quality(odd_docs, train_kneser_ney(trusted_df)).collect()
    assert sorted(row.n_tokens for row in classified_rows) == sorted(
        len(tokenize(row[1])) + 1 for row in make_edge_case_rows()
    )
    assert all(
        1 <= row.perplexity < math.inf and row.keep in (False, row.n_tokens > 1)
        for row in classified_rows
    )

    empty_model = train_kneser_ney(no_docs)
    assert set(
        collect_sorted_rows(classify_quality(odd_docs, empty_model), "perplexity")
    ) == {(1,)}
    assert classify_quality(no_docs, empty_model).isEmpty()


def test_keep_rates_by_quality_label_on_held_out_documents(spark):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 2 == 0
    classified_df = classify_quality(
        docs_df,
        train_kneser_ney(sample_trusted_texts(docs_df, labels_df.filter(~is_held_out))),
    )
    keep_rates_df = (
        classified_df.join(labels_df.filter(is_held_out), "doc_id")
        .groupBy("quality")
        .agg(avg(col("keep").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= 0.85 and keep_rates[0] <= 0.55
