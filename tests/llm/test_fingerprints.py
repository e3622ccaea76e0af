"""Compare fingerprint similarity estimates with the exact weighted Jaccard similarity."""

import math
from collections import Counter

import pytest

from civitally.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, words_of
from tests.sample_data import make_df


def weighted_jaccard_similarity(*texts):
    left, right = (
        Counter(
            {
                word: 1 + math.log(count)
                for word, count in Counter(words_of(text)).items()
            }
        )
        for text in texts
    )
    return (left & right).total() / (left | right).total()


def test_fingerprint_similarity_approximates_weighted_jaccard(spark):
    base = prose(1, 60)
    pairs = [
        (base, base),
        (base, prose(2, 60)),
        (base, f"{prose(1, 30)} {prose(3, 30)}"),
        (base, f"{base} " * 20),
        ("a " * 50 + "b", "a " + "b " * 50),
        ("a", "a a a"),
    ]
    df = make_df(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    estimates = collect_sorted_rows(
        df.select(
            "n", fingerprint_similarity(fingerprint("a", 4096), fingerprint("b", 4096))
        )
    )
    exact = [weighted_jaccard_similarity(*pair) for pair in pairs]
    assert [estimate for _, estimate in estimates] == pytest.approx(exact, abs=0.025)


def test_fingerprint_uses_full_text_and_is_independent_of_partitioning(spark):
    long_text = prose(4, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "B a",
        "a\nb",
        long_text,
        f"{long_text} {prose(5, 200_000)}",
    ]
    docs = documents(spark, texts)
    single_partition_rows = collect_sorted_rows(
        docs.coalesce(1).select("doc_id", fingerprint("text"))
    )
    assert single_partition_rows == collect_sorted_rows(
        docs.repartition(8).select("doc_id", fingerprint("text"))
    )
    fingerprints = [value for _, value in single_partition_rows]
    assert fingerprints[:3] == ["0" * 256] * 3
    assert fingerprints[-4] == fingerprints[-3] and fingerprints[-2] != fingerprints[-1]
    assert docs.limit(0).select(fingerprint("text")).isEmpty()
