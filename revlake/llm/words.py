"""Executor-side helpers that tokenize batches of texts and hash their words and n-grams to 64-bit keys.

Texts are split on ASCII whitespace, and only A to Z are lowercased. Words and n-grams are represented by their keys
throughout; the collision probability for any pair is about 2^-60.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftleft, shiftrightunsigned

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Target amount of text a task processes at a time. Longer documents are not split.
_SLICE_BYTES = 4 << 20


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Hash each word to a 64-bit key."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    ).view(np.int64)


# Sentinel tokens for text boundaries. They contain a space, so no real word can match them.
START, END = hash_words([b"text start", b"text end"]).tolist()


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slice batches by the byte size of their `text` column to bound memory usage."""
    for batch in batches:
        if batch.num_rows:
            cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
            split_points = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES)) + 1
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


class TokenizedTexts:
    """Dictionary-encoded tokens: `codes` index `vocabulary` in text order, and `counts` has each text's word count."""

    def __init__(self, texts: pa.Array):
        token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        tokens = token_lists.flatten().cast(pa.binary())
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        self.vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.keys = hash_words(self.vocabulary)
        self.codes = encoded.indices.to_numpy()
        self.counts = np.bincount(
            token_lists.value_parent_indices().filter(is_word).to_numpy(),
            minlength=len(texts),
        )

    def framed(
        self, values: np.ndarray, before: Sequence[int] = (), after: Sequence[int] = ()
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map words to their `values`, pad each text with `before` and `after`, and concatenate into a flat array.

        Returns that array, each element's text index, and each element's position relative to its text's first word.
        """
        lengths = self.counts + len(before) + len(after)
        row_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        starts = np.cumsum(lengths) - lengths + len(before)
        positions = np.arange(len(row_indices)) - starts[row_indices]
        padded = np.empty(len(row_indices), values.dtype)
        padded[(positions >= 0) & (positions < self.counts[row_indices])] = values[
            self.codes
        ]
        for offset, marker in enumerate(before, -len(before)):
            padded[starts + offset] = marker
        for offset, marker in enumerate(after):
            padded[starts + self.counts + offset] = marker
        return padded, row_indices, positions


def compute_ngram_keys(keys: np.ndarray, order: int) -> Iterator[np.ndarray]:
    """Yield the keys of the n-grams ending at each position, for n from 1 to `order`. The first n - 1 are invalid."""
    ngrams = keys
    yield ngrams
    for _ in range(order - 1):
        prefix_keys = np.roll(ngrams, 1).view(np.uint64)
        ngrams = (prefix_keys << 1 | prefix_keys >> 63).view(np.int64) ^ keys
        yield ngrams


def ngram_key(key_cols: Sequence[str]) -> Column:
    """Compute the same key as `compute_ngram_keys` from columns of word keys. Returns 0 if there are no columns."""

    def combine_keys(acc: Column, key_col: str) -> Column:
        return (
            shiftleft(acc, 1)
            .bitwiseOR(shiftrightunsigned(acc, 63))
            .bitwiseXOR(col(key_col))
        )

    return reduce(combine_keys, key_cols, lit(0).cast("long"))


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words as sorted keys.

    A shorter text produces one shingle, and an empty text produces none.
    """
    tokenized = TokenizedTexts(texts)
    padded, _, _ = tokenized.framed(tokenized.keys, after=[END] * (shingle_size - 1))
    *_, shingles = compute_ngram_keys(padded, shingle_size)
    starts = np.cumsum(tokenized.counts + shingle_size - 1) - tokenized.counts
    ends = starts + np.maximum(
        tokenized.counts - shingle_size + 1, tokenized.counts > 0
    )
    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [keys[mark_run_starts(keys)] for keys in sorted_shingles]


def to_list_array(values: np.ndarray, lengths: Sequence[int]) -> pa.ListArray:
    """Build an Arrow list array by splitting `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
