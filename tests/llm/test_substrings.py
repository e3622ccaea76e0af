"""Compare substring deduplication with a brute-force sliding-window reference."""

import random

import pytest

from civitally.llm.substrings import remove_repeats, find_repeated_factors
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of


def find_repeated_word_positions(texts, window):
    """Return, for each text, the word positions covered by a previously seen window."""
    seen, positions_per_text = set(), []
    for words in map(words_of, texts):
        positions_per_text.append(covered := set())
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                covered.update(range(start, start + window))
            seen.add(ngram)
    return positions_per_text


def generate_overlapping_texts(seed, vocab_size):
    """Generate texts from slices of earlier ones to produce overlapping and nested repeats."""
    rng, texts = random.Random(seed), []
    for _ in range(150):
        texts.append(words := [])
        for _ in range(rng.randrange(7)):
            source = rng.choice(texts)
            start = rng.randrange(len(source) + 1)
            words += source[start : start + rng.randrange(70)]
            words += map(
                str, rng.choices(range(vocab_size), k=rng.choice([0, 0, 1, 12]))
            )
    return [rng.choice(" \n\t").join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(20, 1000), (20, 2), (7, 3), (1, 5000)]
)
def test_factors_match_repeated_windows_and_reference_earlier_source(
    spark, window, vocabulary
):
    texts = [
        *generate_overlapping_texts(window, vocabulary),
        *EDGE_CASE_TEXTS,
        "la " * 500,
    ]
    covered = [set() for _ in texts]
    factors = find_repeated_factors(documents(spark, texts), window).collect()
    for doc_id, start, length, source_id, source_start in factors:
        assert length >= window and (source_id, source_start) < (doc_id, start)
        source = words_of(texts[source_id])[source_start : source_start + length]
        assert words_of(texts[doc_id])[start : start + length] == source
        covered[doc_id].update(range(start, start + length))
    assert covered == find_repeated_word_positions(texts, window)


def test_long_duplicate_passage_produces_single_factor(spark):
    text = prose(1, 200_000)
    factors_df = find_repeated_factors(
        documents(spark, [f"first {text}", f"{text} last"])
    )
    assert collect_sorted_rows(factors_df) == [(1, 0, 200_000, 0, 1)]


def test_removes_only_repeats_and_preserves_edge_case_rows(spark):
    shared, too_short = prose(1, 20), prose(2, 19)
    first = f" {shared}\n\n{too_short} "
    later = f"a\tb\n{shared}  c\n{too_short}"
    rows = [
        (-5, first),
        (-5, first),
        (7, later),
        (7, later),
        (8, shared),
        (9, None),
        (None, later),
    ]
    deduplicated_df = remove_repeats(documents(spark, rows))
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "n_removed", "spans.start", "size"
    ) == [
        *[(-5, first, 39, 0, [], "other")] * 2,
        *[(7, f"a\tb\nc\n{too_short}", 42, 20, [2], "other")] * 2,
        (8, "", 20, 20, [0], "other"),
        (9, None, 0, 0, [], "other"),
        (None, later, 42, 0, [], "other"),
    ]


def test_different_texts_with_same_id_do_not_fail_job(spark):
    long_text = prose(1, 300)
    short_text = prose(1, 25)
    docs = documents(
        spark,
        [(1, long_text), (1, short_text), (2, long_text), (2, short_text), (2, None)],
    )
    assert collect_sorted_rows(
        remove_repeats(docs).filter("doc_id = 1"), "n_removed"
    ) == [(0,), (0,)]


def test_removes_no_words_from_different_texts_with_same_id(spark):
    shared, unique = prose(1, 40), prose(2, 40)
    deduplicated_df = remove_repeats(
        documents(spark, [(1, shared), (2, shared), (2, unique), (3, shared)])
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed") == [
        (1, 0),
        (2, 0),
        (2, 0),
        (3, 40),
    ]
