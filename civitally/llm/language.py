"""Word-level language identification with support for code-switching.

A conditional random field (CRF) labels each word from its prefixes, suffixes, character n-grams and
lexicon membership, with learned transitions between adjacent words. Documents have only one label
each, so training sequences are built by concatenating word spans from different documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from civitally.llm import crf
from civitally.llm.batches import struct_of, make_text_udf
from civitally.llm.words import (
    Words,
    lengths_to_offsets,
    to_numpy_mask,
    hash_windows,
    mix64,
    concat_ranges,
    split_words,
)
from civitally.session import limit_batches
from civitally.storage.scratch import create_small_dataframe

UNDETERMINED = "und"
MAX_EXAMPLES = 4000
EXAMPLE_CHARACTERS = 1000
MAX_LANGUAGES = 500

_FEATURE_SLOTS = 1 << 17
_LONGEST_GRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_WORDS = 500
_TRAINING_STEPS = 80
_SEQUENCES_PER_STEP = 96
_RUNS_PER_SEQUENCE = 3
_LONGEST_RUN = 20


class Lexicon(NamedTuple):
    """Each language's most frequent words, with a feature slot for each set of languages."""

    words: pa.Array
    slots: np.ndarray


class LanguageModel(NamedTuple):
    """A trained model, with ``languages`` in CRF label order. Uses about 0.5 MB per language."""

    languages: list[str]
    lexicon: Lexicon
    field: crf.ChainModel


def fit_language_model(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    The sample is roughly balanced across languages, as far as the data allows. Each example is a
    passage of ``EXAMPLE_CHARACTERS`` from anywhere in its text. Rows with a null ``lang`` or no
    letters are ignored. If no rows remain, the model's only language is ``UNDETERMINED``.

    Raises:
        ValueError: if ``lang`` has more than ``MAX_LANGUAGES`` distinct values.
    """
    limit_batches(docs.sparkSession)
    examples = _sample_examples(docs, max_examples)
    languages, labels = np.unique(
        examples["lang"].to_numpy().astype(str), return_inverse=True
    )
    words = _split_letter_words(examples["text"].combine_chunks())
    lexicon = _learn_lexicon(words, labels)
    label_names = languages.tolist() or [UNDETERMINED]
    batches = (
        _code_switched_batches(words, labels, lexicon) if len(label_names) > 1 else []
    )
    return LanguageModel(
        label_names, lexicon, crf.fit_chain(batches, len(label_names), _FEATURE_SLOTS)
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct with the predicted ``lang``, ``score`` and ``segments`` of a whole text.

    ``lang`` is the language with the highest expected fraction of words, with ties broken
    alphabetically, and ``score`` is that fraction. Words are runs of letters. Each segment gives
    the most likely ``lang`` of a word span, from ``start`` (zero-based) to ``end`` (exclusive).
    Null texts and texts without letters are ``UNDETERMINED``, with score 0 and no segments.
    """
    segments_type = "array<struct<lang string, start int, end int>>"
    return_type = f"lang string, score double, segments {segments_type}"
    return make_text_udf(partial(_predict_languages, model), return_type)(text)


def _sample_examples(docs: DataFrame, max_examples: int) -> pa.Table:
    """Sample distinct passages round-robin across languages, in hash order."""
    labelled = docs.selectExpr("string(lang) AS lang", "string(text) AS text").dropna(
        subset="lang"
    )
    lang_counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    lang_counts = create_small_dataframe(
        docs.sparkSession, lang_counts, "lang string, size bigint"
    )
    max_offset = greatest(length("text") - EXAMPLE_CHARACTERS, lit(0))
    start = pmod(F.hash("text"), max_offset + 1) + 1
    # Approximate each text's rank within its language so that tasks can drop most rows locally.
    approx_rank = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52) * col("size")
    return (
        labelled.join(broadcast(lang_counts), "lang")
        .withColumns(
            {"turn": approx_rank, "text": substring("text", start, EXAMPLE_CHARACTERS)}
        )
        .filter((col("turn") < max_examples) & col("text").rlike(r"\p{L}"))
        .distinct()
        .orderBy("turn", "lang", "text")
        .limit(max_examples)
        .toArrow()
    )


def _split_letter_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of letters, keeping any combining marks that follow them."""
    words = split_words(texts)
    space_prefixed = pc.binary_replace_slice(pc.utf8_lower(words.vocabulary), 0, 0, " ")
    has_non_letters = pc.invert(pc.utf8_is_alpha(words.vocabulary))
    cleaned = pc.replace_substring_regex(
        space_prefixed.filter(has_non_letters), r"[^\pL\pM]\PL*", " "
    )
    return words.respelled(
        pc.replace_with_mask(space_prefixed, has_non_letters, cleaned)
    )


def _learn_lexicon(words: Words, labels: np.ndarray) -> Lexicon:
    word_labels = labels[words.owners()]
    lang_set_hashes = np.zeros(len(words.vocabulary), np.uint64)
    for label, label_hash in enumerate(mix64(np.unique(labels))):
        counts = np.bincount(
            words.codes[word_labels == label], minlength=len(lang_set_hashes)
        )
        top_codes = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        lang_set_hashes[top_codes[counts[top_codes] > 1]] ^= label_hash
    lexicon_codes = np.flatnonzero(lang_set_hashes)
    return Lexicon(
        words.vocabulary.take(lexicon_codes),
        _hash_to_slots(lang_set_hashes[lexicon_codes]),
    )


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_FEATURE_SLOTS - 1)


def _extract_features(vocabulary: pa.Array, lexicon: Lexicon) -> crf.Features:
    """Extract lexicon, affix and n-gram features for each distinct word."""
    concatenated = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary), ""
    )
    char_hashes = mix64(
        np.frombuffer(concatenated[0].as_py().encode("utf-32-le"), np.uint32)
    )
    lengths = pc.utf8_length(vocabulary).to_numpy()
    bounds = lengths_to_offsets(lengths)
    word_indices = np.arange(len(vocabulary))
    lexicon_indices = pc.index_in(vocabulary, lexicon.words)
    items = [word_indices[to_numpy_mask(lexicon_indices.is_valid())]]
    slots = [lexicon.slots[lexicon_indices.drop_null().to_numpy()]]
    for width in range(1, _LONGEST_AFFIX + 1):
        ngrams = hash_windows(char_hashes, width)
        eligible_words = word_indices[lengths >= width]
        # Use different bits of the same hash for the n-gram, prefix and suffix features.
        prefixes = ngrams[bounds[eligible_words]]
        suffixes = ngrams[bounds[eligible_words + 1] - width]
        items += [eligible_words, eligible_words]
        slots += [_hash_to_slots(prefixes >> 20), _hash_to_slots(suffixes >> 40)]
        if width <= _LONGEST_GRAM:
            counts = np.maximum(lengths - width + 1, 0)
            items.append(np.repeat(word_indices, counts))
            slots.append(_hash_to_slots(ngrams[concat_ranges(bounds[:-1], counts)]))
    return crf.Features(len(vocabulary), np.concatenate(items), np.concatenate(slots))


def _code_switched_batches(
    words: Words, labels: np.ndarray, lexicon: Lexicon
) -> Iterator[tuple[crf.Sequences, np.ndarray]]:
    """Yield code-switched sequences and per-word labels, built from random spans of the examples."""
    rng = np.random.default_rng(0)
    example_lengths = words.lengths()
    for _ in range(_TRAINING_STEPS):
        sources = rng.integers(
            len(labels), size=_SEQUENCES_PER_STEP * _RUNS_PER_SEQUENCE
        )
        lengths = np.minimum(
            rng.integers(1, _LONGEST_RUN + 1, len(sources)), example_lengths[sources]
        )
        starts = words.bounds[sources] + rng.integers(
            example_lengths[sources] - lengths + 1
        )
        unique_codes, codes = np.unique(
            words.codes[concat_ranges(starts, lengths)], return_inverse=True
        )
        features = _extract_features(words.vocabulary.take(unique_codes), lexicon)
        bounds = lengths_to_offsets(lengths)[::_RUNS_PER_SEQUENCE]
        yield crf.Sequences(features, codes, bounds), np.repeat(
            labels[sources], lengths
        )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = _split_letter_words(texts)
    features = _extract_features(words.vocabulary, model.lexicon)
    word_probs = crf.marginals(
        model.field, crf.Sequences(features, words.codes, words.bounds)
    )
    has_words = words.lengths() > 0
    text_starts = words.bounds[:-1][has_words]
    scores = np.zeros((len(texts), len(model.languages)))
    scores[has_words] = (
        np.add.reduceat(word_probs, text_starts) / words.lengths()[has_words, None]
    ).round(9)
    label_names = pa.array([*model.languages, UNDETERMINED])

    word_labels = word_probs.argmax(axis=1)
    is_segment_start = np.diff(word_labels, prepend=-1) != 0
    is_segment_start[text_starts] = True
    starts = np.flatnonzero(is_segment_start)
    segment_offsets = np.searchsorted(starts, words.bounds)
    text_offsets = np.repeat(words.bounds[:-1], np.diff(segment_offsets))
    ends = np.append(starts, len(word_labels))[1:]
    segment_langs = label_names.take(word_labels[starts])
    segments = struct_of(
        lang=segment_langs, start=starts - text_offsets, end=ends - text_offsets
    )
    return struct_of(
        lang=label_names.take(
            np.where(has_words, scores.argmax(axis=1), len(model.languages))
        ),
        score=scores.max(axis=1),
        segments=pa.ListArray.from_arrays(segment_offsets, segments),
    )
