"""Toxicity scoring by match density against a weighted lexicon, supplied or learned from labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    log,
    size,
    when,
)

from civitally.llm.batches import struct_of, make_text_udf
from civitally.llm.lexicon import Matcher, fold, pattern
from civitally.llm.samples import labelled_sample
from civitally.llm.words import shingle_sets
from civitally.session import limit_batches
from civitally.storage.scratch import materialize

MAX_EXAMPLES = 20_000
MAX_TERMS = 5000

# Allowlist of harmless phrases containing a word that is an insult in other contexts.
EXCEPTIONS = (
    "trash can",
    "trash bag",
    "trash collection",
    "take out the trash",
    "pond scum",
    "soap scum",
    "clown fish",
    "circus clown",
    "idiot proof",
    "pathetic fallacy",
)

# Smoothing term added to each word count, so one match cannot give a short text an extreme score.
_PRIOR_WORDS = 50
_DEFAULT_MIDPOINT = 0.005
_SHORTEST_STEM = 4
_LONGEST_STEM = 8
_LONGEST_TERM = 64

# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for a learned term.
_LEAST_RATIO, _LEAST_EVIDENCE = 8, 10


class ToxicityModel(NamedTuple):
    """Weights of normalized patterns, exception patterns, and the density that scores 0.5."""

    weights: dict[str, float]
    exceptions: list[str]
    midpoint: float


def lexicon_model(
    terms: Mapping[str, float],
    exceptions: Iterable[str] = EXCEPTIONS,
    midpoint: float = _DEFAULT_MIDPOINT,
) -> ToxicityModel:
    """Build a model from positively weighted words, phrases and stems. Stems end in ``*``."""
    weights = {pattern(term): weight for term, weight in terms.items()}
    return ToxicityModel(weights, list(map(pattern, exceptions)), midpoint)


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Score the full text, returning a struct of ``score`` (0 to 1), ``density`` and ``matches``.

    Density is the total match weight per word. The score is 0.5 when the density equals the
    model's midpoint. Text that is null, empty or has no matches scores 0.
    """
    return_type = "score double, density double, matches array<string>"
    return make_text_udf(partial(_score_texts, model), return_type)(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Iterable[str] = EXCEPTIONS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Learn at most ``max_terms`` words and stems from at most ``max_examples`` labelled texts.

    ``labels`` has a ``doc_id`` and a ``label``, 1 for toxic and 0 for clean; rows with a null are
    ignored. Duplicates and near-duplicates count once, since all their words would otherwise look
    toxic. A term's weight is the fraction of its toxic occurrences in excess of what its frequency
    in clean texts predicts. The midpoint minimizes training error. The lexicon is empty unless
    both classes are present.
    """
    limit_batches(docs.sparkSession)
    model = lexicon_model({}, exceptions)
    examples = materialize(
        labelled_sample(docs, labels, max_examples)
        .withColumn("family", make_text_udf(_min_hashes, "bigint")("text"))
        .groupBy("family", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("words", make_text_udf(_distinct_words, "array<string>")("text"))
    )
    n_words = dict(examples.groupBy("label").agg(F.sum(size("words"))).collect())
    if not n_words.get(0) or not n_words.get(1):
        return model
    compute_weights = partial(
        _compute_term_weights,
        toxic_share=n_words[1] / (n_words[0] + n_words[1]),
        max_terms=max_terms,
    )

    stem_lengths = f"sequence({_SHORTEST_STEM}, {_LONGEST_STEM})"
    valid_lengths = (
        f"slice({stem_lengths}, 1, greatest(length(word) - {_SHORTEST_STEM - 1}, 0))"
    )
    candidates = (
        examples.select("family", "label", explode("words").alias("word"))
        .filter(length("word") <= _LONGEST_TERM)
        .withColumn(
            "width",
            expr(f"explode(array_append({valid_lengths}, {_LONGEST_TERM + 1}))"),
        )
        .withColumn("term", expr("left(concat(' ', word, ' '), width + 1)"))
    )
    model = model._replace(
        weights=compute_weights(candidates, least_evidence=_LEAST_EVIDENCE)
    )
    # A stem may look toxic only because of longer terms, so reweight each term on its own matches.
    matches = explode(
        toxicity(array_join("words", " "), model._replace(exceptions=[])).matches
    )
    matched_terms = examples.select("family", "label", matches.alias("term"))
    model = model._replace(weights=compute_weights(matched_terms, least_evidence=0))

    scored = examples.select(
        "label", toxicity("text", model).density.alias("density")
    ).toArrow()
    return model._replace(
        midpoint=_best_midpoint(*(column.to_numpy() for column in scored))
    )


def _compute_term_weights(
    uses: DataFrame, toxic_share: float, max_terms: int, least_evidence: float
) -> dict[str, float]:
    """Compute weights for the top terms by log-likelihood ratio from labelled term occurrences."""
    n_toxic, n_clean = col("toxic"), col("clean")

    def log_likelihood(count: Column, share: float) -> Column:
        return count * log(greatest(count, lit(1)) / ((n_toxic + n_clean) * share))

    llr = log_likelihood(n_toxic, toxic_share) + log_likelihood(
        n_clean, 1 - toxic_share
    )
    expected_toxic = (n_clean + 0.5) * toxic_share / (1 - toxic_share)
    toxic_text_hash = when(col("label") == 1, col("family"))
    return dict(
        uses.groupBy("term")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - col("label")).alias("clean"),
            (F.min(toxic_text_hash) < F.max(toxic_text_hash)).alias("in_several"),
        )
        .filter(col("in_several") & (n_toxic >= _LEAST_RATIO * expected_toxic))
        .filter(llr >= least_evidence)
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
        .select("term", 1 - expected_toxic / n_toxic)
        .collect()
    )


def _best_midpoint(labels: np.ndarray, densities: np.ndarray) -> float:
    """Return the threshold between adjacent densities that misclassifies the fewest examples."""
    values, inverse = np.unique(np.append(densities, 0), return_inverse=True)
    if len(values) < 2:
        return _DEFAULT_MIDPOINT
    best_idx = np.cumsum(np.bincount(inverse[:-1], 2 * labels - 1, len(values)))[
        :-1
    ].argmin()
    return float(values[best_idx : best_idx + 2].mean())


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text, or 0 if it has no words. Near-duplicates usually share it."""
    return pa.array(
        [row[0].as_py() if len(row) else 0 for row in shingle_sets(texts, 3)]
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    words = [list(dict.fromkeys(fold(text))) for text in texts.to_pylist()]
    return pa.array(words, pa.list_(pa.string()))


def _score_texts(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    matcher = Matcher(model.weights, model.exceptions)
    densities = []
    matches = []
    for words in map(fold, texts.to_pylist()):
        matches.append(matched_terms := matcher.find(words))
        densities.append(
            sum(map(model.weights.get, matched_terms)) / (len(words) + _PRIOR_WORDS)
        )
    density = np.array(densities)
    return struct_of(
        score=density**2 / (density**2 + model.midpoint**2),
        density=density,
        matches=pa.array(matches, pa.list_(pa.string())),
    )
