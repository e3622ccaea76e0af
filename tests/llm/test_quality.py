"""Test the word vectors, neural network and calibration used for quality scoring."""

import numpy as np
import pyarrow as pa
import pytest

from civitally.llm.network import fit_network, fit_temperature
from civitally.llm.quality import fit_quality_model, quality_score
from civitally.llm.samples import labelled_sample
from civitally.llm.word_vectors import SLOTS, learn_word_vectors
from civitally.llm.words import hash_strings
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.sample_data import make_df

LABELS_SCHEMA = "doc_id bigint, label int"


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = documents(
        spark, ["we feed cats at noon", "we feed dogs at noon", "x y trams z", "one"]
    )
    vectors = learn_word_vectors(docs.coalesce(1))
    assert (vectors == learn_word_vectors(docs.repartition(4))).all()
    slots = hash_strings(pa.array(["cats", "dogs", "trams", "one"])) % SLOTS
    cats, dogs, trams, one = vectors.T[slots]
    assert cats @ dogs == pytest.approx(1)
    assert cats @ trams < 0.5 and not one.any()


def test_network_learns_nonlinear_boundary_and_is_calibrated():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 2))
    true_probs = 1 / (1 + np.exp(-3 * features.prod(axis=1)))
    network = fit_network(
        features[:4000], (rng.random(4000) < true_probs[:4000]).astype(int)
    )
    assert (
        np.abs(network.probabilities(features[4000:]) - true_probs[4000:]).mean() < 0.06
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(20_000) < 1 / (1 + np.exp(-logits))
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(spark, ["x"] * 50)
    labels_df = make_df(
        spark,
        [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (3, 0), (99, 1)],
        LABELS_SCHEMA,
    )
    assert collect_sorted_rows(labelled_sample(docs, labels_df, 10)) == [
        (0, "x", 1),
        (3, "x", 0),
    ]
    all_labels_df = make_df(spark, [(n, 1) for n in range(50)], LABELS_SCHEMA)
    assert labelled_sample(docs, all_labels_df, 10).count() == 10


def test_quality_score_uses_full_text_and_handles_edge_cases(spark):
    def make_spam(seed, count):
        return f"{prose(seed, 1)} " * count

    texts = [
        make_text(n, 20 + n) for n in range(100) for make_text in (make_spam, prose)
    ]
    unseen = [prose(500, 60), f"{prose(501, 3)} {make_spam(502, 100)}"]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, prose(503, 200_000), *unseen])
    labels_df = make_df(spark, [(n, n % 2) for n in range(len(texts))], LABELS_SCHEMA)

    def fit_and_score(train_labels_df):
        scored_df = docs.select(
            "doc_id", quality_score("text", fit_quality_model(docs, train_labels_df))
        )
        return [score for _, score in collect_sorted_rows(scored_df)[len(texts) :]]

    scores = fit_and_score(labels_df)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2]
    assert scores[-2] > 0.9 > 0.1 > scores[-1]
    assert set(fit_and_score(labels_df.limit(0))) == {0.5}
