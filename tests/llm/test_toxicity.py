"""Test lexicon matching and toxicity model training. The insults are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civitally.llm.lexicon import Matcher, fold
from civitally.llm.toxicity import fit_toxicity_model, lexicon_model, toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose
from tests.sample_data import make_df


@pytest.mark.parametrize(
    "disguised",
    [
        *("LOSERS!!", "1o5er5", "l0$er$", "(losers),", "losers$$$"),
        *("l\u043es\u0435rs", "\uff4c\uff4fsers", "los\u200bers"),
    ],
)
def test_normalises_obfuscated_words(disguised):
    assert fold(disguised) == fold("losers")


def test_normalisation_preserves_numbers_and_accents():
    assert fold("505 côte") == ["505", "côte"]


@settings(max_examples=300, database=None, deadline=None)
@given(
    st.sets(st.text("ab ", min_size=1, max_size=4)), st.lists(st.text("ab", min_size=1))
)
def test_matcher_returns_outermost_matches(patterns, words):
    text = f" {' '.join(words)} "
    spans = {
        (match.start(), match.start() + len(pattern))
        for pattern in filter(str.strip, patterns)
        for match in re.finditer(f"(?={pattern})", text)
    }
    outermost = [
        s for s in spans if not any(o[0] <= s[0] and s[1] <= o[1] for o in spans - {s})
    ]
    assert Matcher(patterns).find(words) == [
        text[start:end] for start, end in sorted(outermost)
    ]


def predict_toxicity(spark, texts, model):
    predictions_df = documents(spark, texts).select("doc_id", toxicity("text", model))
    return [row[1] for row in sorted(predictions_df.collect())]


def test_density_is_match_weight_per_word_excluding_allowlisted_phrases(spark):
    model = lexicon_model({"trash": 1, "dolt*": 2, "shut up": 0.5}, midpoint=1 / 52)
    expected = {
        "you tr@sh": 1 / 52,
        "d0ltish trash, SHUT\nUP": 3.5 / 54,
        "a trash can": 0,
        "trash can trash": 1 / 53,
        "trashy adolt": 0,
        "fine " * 199_949 + "trash": 1 / 200_000,
        **dict.fromkeys(EDGE_CASE_TEXTS, 0),
    }
    predictions = predict_toxicity(spark, expected, model)
    assert [row.density for row in predictions] == pytest.approx(
        list(expected.values())
    )
    assert (predictions[0].score, predictions[-1].score) == (0.5, 0)


def test_learned_stem_matches_unseen_words_and_duplicates_do_not_bias_model(spark):
    def make_insults(seed):
        return " ".join(f"zorb{word}" for word in prose(seed, 3).split())

    texts = [
        f"{prose(n, 60)} {make_insults(n) if n % 8 == 0 else ''}" for n in range(200)
    ]
    labels = [(n, int(n % 8 == 0 or n >= 200)) for n in range(260)] + [
        (260, 0),
        (261, None),
    ]
    docs = documents(spark, [*texts, *(f"{texts[0]} {n}" for n in range(60)), None, ""])
    labels_df = make_df(spark, labels, "doc_id bigint, label int")
    model = fit_toxicity_model(docs, labels_df)
    toxic, clean = predict_toxicity(
        spark, [f"{prose(900, 60)} {make_insults(901)}", prose(0, 60)], model
    )
    assert toxic.score > 0.5 and clean.score == 0
    assert fit_toxicity_model(docs, labels_df.filter("label = 0")).weights == {}
