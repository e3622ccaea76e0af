"""Compare the array helpers shared by all operators with plain Python equivalents."""

import string

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm import batches
from civitally.llm.id_ranges import compute_range_bounds
from civitally.llm.words import (
    first_occurrence_indices,
    hash_strings,
    shingle_sets,
    split_words,
)
from tests.llm.corpora import documents, words_of

TEXTS = st.lists(
    st.none() | st.text("abAÉ\x00\x1c\xa0 \t\n\x0b", max_size=24), max_size=6
)
fast_settings = settings(max_examples=200, database=None, deadline=None)


@fast_settings
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array([None, *texts], pa.string())[1:])
    actual = words.joined(words.bounds[:-1], words.lengths()).to_pylist()
    assert actual == [" ".join(words_of(text)) for text in texts]


@fast_settings
@given(st.lists(st.text("a\x00", max_size=20), max_size=30))
def test_hashes_are_equal_iff_strings_are_equal(strings):
    hashes = hash_strings(pa.array(strings, pa.string()))
    assert first_occurrence_indices(hashes).tolist() == [
        strings.index(text) for text in strings
    ]


@fast_settings
@given(TEXTS, st.integers(1, 4))
def test_shingle_overlaps_match_python_sets(texts, width):
    def build_shingles(text):
        ascii_lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        words = words_of((text or "").translate(ascii_lower))
        return {
            tuple(words[n : n + width]) for n in range(max(len(words) - width + 1, 1))
        } - {()}

    def count_overlaps(sets):
        return [
            len([value for value in left if value in right])
            for left in sets
            for right in sets
        ]

    actual = shingle_sets(pa.array(texts, pa.string()), width).to_pylist()
    assert count_overlaps(actual) == count_overlaps(list(map(build_shingles, texts)))


def test_chunks_are_bounded_and_preserve_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 100)
    texts = [None, "", *["x" * 30] * 20, "y" * 1000, "z"]
    chunks = [
        c["text"].to_pylist()
        for c in batches.chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts
    assert max(map(len, chunks)) <= 5


def test_id_ranges_are_balanced_by_bytes_not_row_count(spark):
    sizes = np.array([10_000] * 400 + [10] * 4000)
    upper_bounds = compute_range_bounds(
        documents(spark, ["x" * size for size in sizes]), 400_000
    )
    bytes_per_range = np.bincount(
        np.searchsorted(upper_bounds, np.arange(len(sizes))), sizes
    )
    assert upper_bounds[-1] == len(sizes) - 1
    assert bytes_per_range.max() < 800_000
