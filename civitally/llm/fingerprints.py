"""Document fingerprints using consistent weighted sampling, or weighted MinHash (Ioffe, 2010).

Each text is a weighted set of its lowercase words, with weights ``1 + ln(count)``. The probability
that two texts match on a sample equals their generalised Jaccard similarity: the sum of the minimum
weights divided by the sum of the maximum weights. A fingerprint depends only on its text, so no
shuffle is needed and fingerprints are comparable across runs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    length,
    lit,
    regexp_extract_all,
    size,
    zip_with,
)

from civitally.llm.batches import make_text_udf
from civitally.llm.words import hash_strings, mix64, split_words

NUM_SAMPLES = 64

# Each sample is stored as a 16-bit id, so different samples collide with probability 1/65,536.
_TERM_ID_BITS = 16


def fingerprint(text: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Compute the fingerprint of a whole text, with four hexadecimal digits per sample.

    Texts that are identical, or differ only in case, whitespace or word order, have the same
    fingerprint. Null texts and texts without words have an all-zero fingerprint.
    """
    return make_text_udf(partial(_compute_fingerprints, samples=samples), "string")(
        text
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""
    sample_pattern = lit("." * (_TERM_ID_BITS // 4))
    left_samples, right_samples = (
        regexp_extract_all(side, sample_pattern, 0) for side in (left, right)
    )
    matches = array_remove(
        zip_with(left_samples, right_samples, lambda a, b: a == b), False
    )
    return size(matches) / (length(left) / (_TERM_ID_BITS // 4))


def _compute_fingerprints(texts: pa.Array, samples: int) -> pa.Array:
    words = split_words(pc.utf8_lower(texts))
    doc_term_keys, counts = np.unique(
        (words.owners() << 32) + words.codes, return_counts=True
    )
    nonempty_rows, row_starts = np.unique(doc_term_keys >> 32, return_index=True)
    # Hashes depend only on the term and its weight, so compute them once per distinct pair.
    term_count_keys, inverse_indices = np.unique(
        (counts << 32) + (doc_term_keys & 0xFFFFFFFF), return_inverse=True
    )
    term_hashes = hash_strings(words.vocabulary)[term_count_keys & 0xFFFFFFFF]
    log_weights = np.log1p(np.log(term_count_keys >> 32))

    signatures = np.zeros((len(texts), samples), ">u2")
    for sample, multipliers in enumerate(
        mix64(np.arange(6 * samples)).reshape(samples, 6) | 1
    ):
        min_hashes = np.minimum.reduceat(
            _sample_weighted_hashes(term_hashes, log_weights, multipliers)[
                inverse_indices
            ],
            row_starts,
        )
        signatures[nonempty_rows, sample] = min_hashes.astype(np.uint16)
    return pa.array([row.tobytes().hex() for row in signatures])


def _sample_weighted_hashes(
    term_hashes: np.ndarray, log_weights: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Hash each weighted term for one sample, with its id in the low bits. The minimum is sampled."""

    def draw_uniform(index: int) -> np.ndarray:
        return (term_hashes * multipliers[index]).view(np.int64) * 2.0**-64 + 0.5

    # Each is the sum of two exponential variates, so both follow Gamma(2, 1).
    step = -np.log(draw_uniform(0) * draw_uniform(1))
    scale = -np.log(draw_uniform(2) * draw_uniform(3))
    offset = draw_uniform(4)
    level = np.floor(log_weights / step + offset)
    hash_values = scale * np.exp(step * (offset - level - 1))
    term_ids = (term_hashes + level.astype(np.uint64)) * multipliers[5] >> (
        64 - _TERM_ID_BITS
    )
    # Positive floats sort in the same order as their bit patterns.
    return hash_values.view(np.uint64) >> _TERM_ID_BITS << _TERM_ID_BITS | term_ids
