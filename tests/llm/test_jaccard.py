from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revlake.llm import queries
from revlake.llm.jaccard import sets
from revlake.llm.jaccard.filters import SimilarityConfig, TokenSet, links
from revlake.llm.words import shingle_sets
from tests.llm.corpus import apply_random_edits, generate_text, tokenize


def shingles(text, width):
    words = tokenize(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(texts, config):
    """Return each text's index, shingle count, connected component and degree by comparing all pairs."""
    doc_shingles = [shingles(text, config.width) for text in texts]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if doc_shingles[i] and 100 * len(
            doc_shingles[i] & doc_shingles[j]
        ) >= config.percent * len(doc_shingles[i] | doc_shingles[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
            degrees[i] += 1
            degrees[j] += 1
    return [
        (index, len(doc_shingles[index]), labels[index], degrees[index])
        for index in range(len(texts))
    ]


@pytest.fixture(scope="module")
def tangled():
    """Star- and chain-shaped near-duplicate clusters around the threshold, shared passages, and tiny-vocabulary texts."""
    rng, texts = Random(3), []
    for length in (12, 40, 90, 200):
        chain = [generate_text(rng, length)]
        texts += [
            apply_random_edits(rng, chain[0], rng.randrange(length // 20 + 2))
            for _ in range(40)
        ]
        for _ in range(15):
            chain.append(apply_random_edits(rng, chain[-1], 1 + length // 100))
        texts += chain + [
            f"{chain[0]} {generate_text(rng, rng.randrange(1, length // 3))}"
            for _ in range(15)
        ]
    texts += [generate_text(rng, rng.randrange(12), vocabulary=2) for _ in range(80)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(-6, 6), min_size=1), min_size=2),
    st.integers(1, 100),
    st.integers(1, 5),
)
def test_links_match_brute_force_for_any_number_of_orderings(
    input_sets, percent, num_orderings
):
    token_sets = [
        TokenSet(len(tokens), np.array(sorted(tokens))) for tokens in input_sets
    ]
    adjacency = links(token_sets, None, SimilarityConfig(1, percent, num_orderings))
    actual = {(i, j) for i, neighbors in adjacency for j in neighbors}
    pairs = combinations(enumerate(input_sets), 2)
    assert actual == {
        (i, j) for (i, a), (j, b) in pairs if 100 * len(a & b) >= percent * len(a | b)
    }


@settings(deadline=None)
@given(
    st.lists(st.text("aAbÉé \n\x0b\x1c\xa0", max_size=30), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_keys_map_one_to_one_to_shingles(texts, width):
    key_sets = [set(keys) for keys in shingle_sets(pa.array(texts), width)]
    reference_sets = [shingles(t, width) for t in texts]
    assert [len(a & b) for a in key_sets for b in key_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]
