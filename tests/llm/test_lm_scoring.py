import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from revlake.llm import queries
from revlake.llm.lm_scoring import score_texts, train_language_model
from revlake.llm.log_bilinear import LogBilinear
from revlake.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_rows, tokenize
from tests.support import collect_sorted_rows, sample_dir


def reference_unigram_stats(texts, train_texts):
    """Compute each text's token count, in-vocabulary token count and baseline score from unigram counts."""
    counts = Counter(
        token for text in train_texts for token in [*tokenize(text), " end"]
    )
    normalizer = counts.total() + len(counts) + 1
    freqs_by_text = (
        [counts[token] for token in [*tokenize(text), " end"]] for text in texts
    )
    return sorted(
        (
            len(freqs),
            np.count_nonzero(freqs),
            sum(math.log10((c + 1) / normalizer) for c in freqs),
        )
        for freqs in freqs_by_text
    )


@pytest.fixture
def network():
    model = LogBilinear(np.array([5.0, 1, 3, 1]), context=2, dimensions=3)
    model.parameters = np.random.default_rng(1).normal(0, 0.7, model.parameters.shape)
    return model


def test_probabilities_sum_to_one_for_every_context(network):
    first, second, targets = np.indices((5, 5, 4)).reshape(3, -1)
    probabilities = np.exp(
        network.log_probabilities(np.stack([first, second]), targets)
    )
    assert np.allclose(probabilities.reshape(25, 4).sum(axis=1), 1)


def test_contrastive_loss_gradient_matches_finite_differences(network):
    contexts = np.array([[4, 0, 0], [4, 4, 2]])
    targets = np.array([0, 2, 2])
    noise = np.array([1, 1, 3])

    def loss(parameters):
        inputs, positions, outputs, biases = network._parts(parameters)
        predicted = (
            inputs[contexts[0]] @ positions[0] + inputs[contexts[1]] @ positions[1]
        )
        logits = predicted @ outputs.T + biases - math.log(len(noise))
        return (
            np.logaddexp(0, -logits[range(3), targets]).sum()
            + np.logaddexp(0, logits[:, noise]).sum()
        )

    perturbations = 1e-6 * np.eye(len(network.parameters))
    numerical_gradient = [
        (loss(network.parameters + delta) - loss(network.parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert np.allclose(
        network.gradient(contexts, targets, noise), numerical_gradient, atol=1e-6
    )


def test_model_learns_word_order(spark):
    rng = Random(3)
    texts = [
        " ".join(f"w{(start + 7 * step) % 30}" for step in range(300))
        for start in range(600)
    ]
    model = train_language_model(documents(spark, enumerate(texts)))
    shuffled = " ".join(rng.sample(texts[0].split(), 300))
    ordered_row, shuffled_row = collect_sorted_rows(
        score_texts(documents(spark, enumerate([texts[0], shuffled])), model)
    )
    assert ordered_row[3] == pytest.approx(shuffled_row[3])
    assert 0 > ordered_row[4] > 0.5 * ordered_row[3] > ordered_row[3] > shuffled_row[4]


@pytest.mark.parametrize("max_hot", [10**6, 0])
def test_handles_edge_case_rows(spark, odd_docs, max_hot):
    texts = [row[1] for row in make_edge_case_rows()]
    scores = score_texts(
        odd_docs,
        train_language_model(documents(spark, make_edge_case_rows()[:-1]), frequent=5),
        max_hot,
    )
    rows = collect_sorted_rows(scores, "n_tokens", "n_known", "base_score", "score")
    assert np.allclose(
        [row[:3] for row in rows], reference_unigram_stats(texts, texts[:-1]), rtol=1e-9
    )
    assert all(-math.inf < row[3] < 0 for row in rows)


def test_empty_tables(odd_docs, no_docs):
    untrained = train_language_model(no_docs)
    scores = score_texts(odd_docs, untrained).selectExpr(
        "n_known", "base_score", "score < 0"
    )
    assert set(collect_sorted_rows(scores)) == {(0, 0, True)}
    assert score_texts(no_docs, untrained).isEmpty()


def test_query_matches_reference_counts_and_beats_unigram_baseline_on_held_out_text(
    spark,
):
    data_dir = sample_dir("sf0.01")
    texts = dict(
        collect_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    train_texts = [
        text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    scores = queries.language_model_scores(spark, data_dir).toPandas()
    actual = sorted(zip(scores.n_tokens, scores.n_known, scores.base_score))
    assert np.allclose(
        actual, reference_unigram_stats(texts.values(), train_texts), rtol=1e-9
    )
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    held_out = scores[scores.held_out]
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()
