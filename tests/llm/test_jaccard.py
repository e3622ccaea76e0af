"""Compare the Jaccard similarity join with a brute-force, all-pairs reference."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from civitally.llm.jaccard import drop_near_duplicates, jaccard_join
from civitally.llm.sparse_product import overlap_counts
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of


def brute_force_similar_pairs(texts, width, threshold):
    shingle_sets = []
    for words in (words_of((text or "").encode().lower().decode()) for text in texts):
        starts = range(max(len(words) - width + 1, 1))
        shingle_sets.append({tuple(words[n : n + width]) for n in starts} - {()})
    neighbours = [
        {
            n
            for n, b in enumerate(shingle_sets)
            if a and len(a & b) >= threshold * len(a | b)
        }
        for a in shingle_sets
    ]
    rows = []
    for doc_id, shingles in enumerate(shingle_sets):
        visited, frontier = set(), {doc_id}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[n] for n in frontier)) - visited
        rows.append(
            (doc_id, len(shingles), min(visited), len(neighbours[doc_id] - {doc_id}))
        )
    return rows


def generate_near_duplicates(seed):
    """Generate clusters of texts by small successive edits, so many pairs are near any threshold."""
    rng = random.Random(seed)
    texts = [
        words_of(prose(n, length))
        for n, length in enumerate([1, 2, 6, 12, 22, 60, 60, 900])
    ]
    for _ in range(260):
        words = list(rng.choice(texts))
        position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
        words[position : position + rng.randrange(2)] = rng.choices(
            "abAB", k=rng.randrange(3)
        )
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("width", "threshold", "block_rows"),
    [(3, "0.9", 1024), (5, "0.8", 4), (1, "0.3", 16)],
)
def test_components_and_neighbour_counts_match_brute_force(
    spark, width, threshold, block_rows
):
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(99, 200),
    ]
    joined_df = jaccard_join(
        documents(spark, texts), width, float(threshold), block_rows
    )
    assert collect_sorted_rows(joined_df) == brute_force_similar_pairs(
        texts, width, Fraction(threshold)
    )


@pytest.mark.parametrize("density", [0.002, 0.5])
def test_overlap_counts_match_matrix_product_for_sparse_and_dense_blocks(density):
    left, right = (
        np.random.default_rng(n).random((n, 2500)) < density for n in (70, 90)
    )
    index_lists = [
        pa.array([np.flatnonzero(row) for row in block]) for block in (left, right)
    ]
    assert (overlap_counts(*index_lists) == left.astype(float) @ right.T).all()


def test_deduplicates_large_clusters_and_long_texts(spark):
    base, long_text = prose(1, 80), prose(2, 150_000)
    rows = [
        *[base] * 1500,
        *(f"{base} {n}" for n in range(1500)),
        long_text,
        f"{long_text} end",
        None,
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (None, base), (0, base)])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "size") == [
        (n, "other") for n in (0, 3000, 3002, None)
    ]


def test_texts_with_same_id_are_compared_independently(spark):
    first, second, unmatched = (prose(seed, 60) for seed in (1, 2, 3))
    rows = [
        (1, f"{first} x"),
        (5, first),
        (5, second),
        (5, unmatched),
        (7, f"{second} x"),
        (7, None),
    ]
    assert collect_sorted_rows(jaccard_join(documents(spark, rows))) == [
        (1, 57, 1, 1),
        (5, 56, 1, 1),
        (5, 56, 5, 0),
        (5, 56, 5, 1),
        (7, 0, 7, 0),
        (7, 57, 5, 1),
    ]
