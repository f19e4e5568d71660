"""Find matching sets by intersecting the prefix filters of several token orderings, then verifying the exact overlap.

Under any global token ordering, two sets with similarity of at least t share a token among the first
n - ceil(t * n) + 1 of each. Each additional ordering therefore prunes more candidate pairs without false negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import floor

# Odd multiplier (2^64 divided by the golden ratio). Its powers permute token keys into uncorrelated orderings.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Texts match if their `width`-word shingle sets have Jaccard similarity of at least `percent`%.

    `orders` is the number of token orderings used for prefix filtering: ascending frequency first, then hash-based
    orderings. It does not affect the result.
    """

    width: int = 5
    percent: int = 80
    orders: int = 3

    def __post_init__(self):
        if not (
            1 <= self.width <= 16 and 1 <= self.percent <= 100 and self.orders >= 1
        ):
            raise ValueError(
                "Shingles have 1 to 16 words, the similarity is 1 to 100%, and there must be an order."
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of tokens a set of this size must share with any matching set."""
        return floor((size * self.percent + 99) / 100)


class TokenSet(NamedTuple):
    """A set's total size and the tokens it shares with other sets, in ascending frequency order.

    Tokens exclusive to this set sort first in every ordering. They count toward the prefix length but are not stored.
    """

    size: int
    tokens: np.ndarray


def links(
    left: Sequence[TokenSet], right: Sequence[TokenSet] | None, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each index in `left` with the indices of its matches in `right`, or later in `left` for a self-join."""
    vocabulary = np.unique(np.concatenate([token_set.tokens for token_set in left]))
    left_bitmaps = _build_bitmaps(left, vocabulary, config)
    right_bitmaps = _build_bitmaps(right, vocabulary, config) if right else left_bitmaps
    sizes = np.array([token_set.size for token_set in right or left])
    percent = config.percent
    for i, (size, _) in enumerate(left):
        candidates = np.arange(0 if right else i + 1, len(sizes))
        candidates = candidates[
            (100 * sizes[candidates] >= percent * size)
            & (100 * size >= percent * sizes[candidates])
        ]
        for order in range(config.orders):
            candidates = candidates[
                (right_bitmaps[order, candidates] & left_bitmaps[order, i]).any(axis=1)
            ]
        overlap = np.bitwise_count(
            right_bitmaps[-1, candidates] & left_bitmaps[-1, i]
        ).sum(axis=1, dtype=np.int64)
        yield i, candidates[
            100 * overlap >= percent * (size + sizes[candidates] - overlap)
        ]


def _build_bitmaps(
    sets: Sequence[TokenSet], vocabulary: np.ndarray, config: SimilarityConfig
) -> np.ndarray:
    """Build bitmaps over `vocabulary`, indexed by layer and set: one prefix layer per ordering, then the full sets."""
    num_words = -(-len(vocabulary) // 64)
    bitmaps = np.empty((config.orders + 1, len(sets), num_words), np.uint64)
    for i, (size, tokens) in enumerate(sets):
        prefix_length = len(tokens) - -(-size * config.percent // 100) + 1
        bits = np.searchsorted(vocabulary, tokens).clip(max=len(vocabulary) - 1)
        bits[vocabulary[bits] != tokens] = -1
        flags = np.zeros((config.orders + 1, 64 * num_words + 1), bool)
        flags[0, bits[:prefix_length]] = flags[-1, bits] = True
        for order in range(1, config.orders):
            ranks = tokens.view(np.uint64) * np.uint64(
                pow(_HASH_MULTIPLIER, order, 1 << 64)
            )
            flags[
                order, bits[np.argpartition(ranks, prefix_length - 1)[:prefix_length]]
            ] = True
        bitmaps[:, i] = np.packbits(flags[:, :-1], axis=1).view(np.uint64)
    return bitmaps
