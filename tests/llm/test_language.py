"""Test the CRF against exhaustive enumeration, and word-level tagging on synthetic languages."""

import itertools

import numpy as np
import pytest

from civitally.llm import crf
from civitally.llm.language import fit_language_model, identify_language
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.sample_data import make_df

ALPHABETS = {"north": "aeknrst", "south": "aeilmou", "east": "абвгде"}

CODES = np.array([0, 1, 2, 1, 0, 2, 2])
BOUNDS = np.array([0, 2, 2, 6, 7])
SEQUENCES = crf.Sequences(crf.Features(3, np.arange(3), np.arange(3)), CODES, BOUNDS)
LABEL_SEQUENCES = np.array(list(itertools.product(range(3), repeat=len(CODES))))


def make_random_crf():
    return crf.ChainModel(*np.random.default_rng(1).normal(size=(2, 3, 3)))


def probabilities(crf_model):
    """Return the probability of each possible labelling of the sequences."""
    non_initial = np.setdiff1d(np.arange(len(CODES)), BOUNDS)
    transition_scores = crf_model.transitions[
        LABEL_SEQUENCES[:, non_initial - 1], LABEL_SEQUENCES[:, non_initial]
    ].sum(axis=1)
    potentials = np.exp(
        crf_model.weights[LABEL_SEQUENCES, CODES].sum(axis=1) + transition_scores
    )
    return potentials / potentials.sum()


def test_marginals_match_exhaustive_enumeration():
    crf_model = make_random_crf()
    expected = np.tensordot(probabilities(crf_model), np.eye(3)[LABEL_SEQUENCES], 1)
    assert crf.marginals(crf_model, SEQUENCES) == pytest.approx(expected)


def test_likelihood_gradient_matches_finite_differences():
    crf_model, target_index = make_random_crf(), 1234
    log_likelihood = np.log(probabilities(crf_model)[target_index])
    for params, gradient in zip(
        crf_model,
        crf.likelihood_gradient(crf_model, SEQUENCES, LABEL_SEQUENCES[target_index]),
    ):
        for index in np.ndindex(3, 3):
            params[index] += 1e-6
            numerical_gradient = (
                np.log(probabilities(crf_model)[target_index]) - log_likelihood
            ) / 1e-6
            params[index] -= 1e-6
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, prose(n, 80, letters))
        for lang, letters in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [(None, "unlabelled"), ("digits", "123"), ("nothing", None)]
    return fit_language_model(make_df(spark, rows, "lang string, text string"))


def predict_languages(spark, texts, model):
    predictions_df = documents(spark, texts).select(
        "doc_id", identify_language("text", model)
    )
    return [row[1] for row in sorted(predictions_df.collect())]


def test_segments_code_switched_text_by_language(spark, model):
    segments = [("north", 30), ("south", 8), ("east", 2), ("north", 10)]
    text = ", 42 ".join(
        prose(90 + n, size, ALPHABETS[lang]) for n, (lang, size) in enumerate(segments)
    )
    (prediction,) = predict_languages(spark, [text], model)
    assert [(lang, end - start) for lang, start, end in prediction.segments] == segments
    assert (prediction.lang, prediction.score) == (
        "north",
        pytest.approx(0.8, abs=0.02),
    )


def test_context_determines_language_of_ambiguous_word(spark, model):
    texts = [
        f"{prose(7, 3, ALPHABETS[lang])} aeae {prose(8, 3, ALPHABETS[lang])}"
        for lang in ALPHABETS
    ]
    predictions = predict_languages(spark, texts[:2], model)
    assert [row.segments for row in predictions] == [
        [("north", 0, 7)],
        [("south", 0, 7)],
    ]


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    long_text = (
        f"{prose(1, 20_000, ALPHABETS['north'])} {prose(2, 60_000, ALPHABETS['east'])}"
    )
    *edge_case_preds, long_word_pred, long_text_pred = predict_languages(
        spark, [*EDGE_CASE_TEXTS, "ou" * 200_000, long_text], model
    )
    assert model.languages == sorted(ALPHABETS)
    assert (
        long_word_pred.lang,
        long_text_pred.lang,
        round(long_text_pred.score, 2),
    ) == ("south", "east", 0.75)
    for text, prediction in zip(EDGE_CASE_TEXTS, edge_case_preds):
        if any(map(str.isalpha, text or "")):
            assert prediction.lang in ALPHABETS and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0, [])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], "und"), ([("only", "abc")], "only")]
)
def test_handles_fewer_than_two_training_languages(spark, rows, expected):
    model = fit_language_model(make_df(spark, rows, "lang string, text string"))
    predictions = predict_languages(spark, ["xyz", ""], model)
    assert [row[:2] for row in predictions] == [(expected, 1), ("und", 0)]
