"""Learn word vectors by random indexing (Kanerva et al., 2000) and pool them per document.

Every word has a fixed sparse random *index vector*. Its word vector is the sum of the index vectors
of its context words across the corpus, so words in similar contexts get similar vectors. Words are
hashed into a fixed number of slots, which bounds the table size regardless of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from civitally.llm.batches import chunks
from civitally.llm.words import hash_strings, mix64, split_words
from civitally.session import limit_batches

SLOTS = 1 << 16
DIMENSIONS = 32

# Number of context words on each side of a word, and the nonzero entries of an index vector.
_CONTEXT_RADIUS = 2
_INDEX_SIGNS = (1, -1, 1, -1)


def learn_word_vectors(
    docs: DataFrame, slots: int = SLOTS, dimensions: int = DIMENSIONS
) -> np.ndarray:
    """Learn unit vectors from each full ``text``, as an array of shape ``(dimensions, slots)``.

    Each task computes partial sums, which Spark aggregates by slot. The sums are integers, so they
    do not depend on the partitioning. Slots with no context words remain zero.
    """
    limit_batches(docs.sparkSession)
    names = [f"d{dimension}" for dimension in range(dimensions)]
    schema = ", ".join(f"{name} bigint" for name in ["slot", *names])
    sums = (
        docs.select(col("text").cast("string"))
        .mapInArrow(partial(_context_sums, slots, names), schema)
        .groupBy("slot")
        .sum(*names)
        .toArrow()
    )
    vectors = np.zeros((dimensions, slots), np.float32)
    for row, column in zip(vectors, sums.columns[1:]):
        row[sums["slot"].to_numpy()] = column.to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=0), 1)


def _context_sums(
    slots: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(slots * len(names), np.int64)
    for chunk in chunks(batches):
        words = split_words(chunk["text"])
        hashes, text_indices = hash_strings(words.vocabulary), words.owners()
        row_offsets = ((hashes % slots).astype(np.int64) * len(names))[words.codes]
        lag_masks = [
            (lag, text_indices[lag:] == text_indices[:-lag])
            for lag in range(1, _CONTEXT_RADIUS + 1)
        ]
        for i, sign in enumerate(_INDEX_SIGNS):
            dim_indices = (mix64(hashes + i) % len(names)).astype(np.int64)[words.codes]
            for lag, is_same_text in lag_masks:
                signs = sign * is_same_text
                np.add.at(sums, row_offsets[lag:] + dim_indices[:-lag], signs)
                np.add.at(sums, row_offsets[:-lag] + dim_indices[lag:], signs)
    table = sums.reshape(slots, len(names))
    used_slots = np.flatnonzero(table.any(axis=1))
    yield pa.record_batch(
        [used_slots, *np.ascontiguousarray(table[used_slots].T)], ["slot", *names]
    )


def pooled_width(vectors: np.ndarray) -> int:
    """Return the number of features produced by ``pool_word_vectors``."""
    return 2 * len(vectors) + 2


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Pool word vectors into one feature row per text. Texts with no words get all zeros.

    The features are the mean and standard deviation of the word vectors, the mean cosine
    similarity of adjacent words (a signal of repetition), and the log word count.
    """
    words = split_words(texts)
    slots = (hash_strings(words.vocabulary) % vectors.shape[1]).astype(np.int64)[
        words.codes
    ]
    has_words = words.lengths() > 0
    starts = words.bounds[:-1][has_words]
    lengths = words.lengths()[has_words]

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, starts) / lengths

    columns = []
    cosines = np.zeros(len(slots), np.float32)
    for dimension in vectors:
        values = dimension[slots]
        means = mean_per_text(values)
        columns += [
            means,
            np.sqrt(np.maximum(mean_per_text(values * values) - means**2, 0)),
        ]
        cosines[1:] += values[1:] * values[:-1]
    cosines[starts] = 0
    columns += [
        mean_per_text(cosines) * lengths / np.maximum(lengths - 1, 1),
        np.log1p(lengths),
    ]
    features = np.zeros((len(texts), pooled_width(vectors)))
    features[has_words] = np.column_stack(columns)
    return features
