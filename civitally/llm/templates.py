"""Convert texts to templates by replacing numbers, names and units with typed placeholders."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civitally.llm.words import (
    Words,
    lengths_to_offsets,
    to_numpy_mask,
    hash_windows,
    hash_strings,
    mix64,
    split_words,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# Sentinel for an unconstrained back-reference: a literal, or a value that may repeat by chance.
FREE = -1

# English numerals.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and ratio. Plurals ending in "s" also match.
_UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet yard mile milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre
    cup pint quart gallon second minute hour day week month year dollar euro cent yen rupee
    percent degree
""".split()
_UNIT_SIGNS = (
    "mm cm m km ft mg g kg oz lb lbs ml l sec min h hr mph kph % $ € £ ¥ ₹".split()
)

# English words that are capitalised at the start of a sentence but are not names.
_SENTENCE_STARTERS = """
    a after all an and are as at before both but by calculate can compute determine did do does each
    every find for from given he her his how i if in is it its let my no now of on or our she since
    so solve some suppose that the their then there these they this those to was we were what when
    where which while who why will with you your
""".split()

# Matches a numeral, one character of an unspaced script, a run of other letters, or a unit symbol.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"
_TOKEN = rf"(\pN+(?:[.,/]\pN+)*|[{_UNSPACED_SCRIPTS}]|(?:[^\PL{_UNSPACED_SCRIPTS}]|\pM)+|[%$€£¥₹])|."


class TokenView(NamedTuple):
    """Texts encoded as sequences of symbols, each a literal word or a placeholder.

    ``back`` is the distance from a placeholder to the previous one with the same value in its text.
    It is 0 for a name's first occurrence and ``FREE`` for other first occurrences and literals.
    Two passages of a template are a parameterized match iff these distances agree (Baker, 1993).
    """

    tokens: Words
    symbols: np.ndarray
    is_slot: np.ndarray
    back: np.ndarray

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and hash of each window whose symbols are at least half literals."""
        starts = self.tokens.run_starts(width)
        slot_cumsum = lengths_to_offsets(self.is_slot)
        starts = starts[
            2 * (slot_cumsum[starts + width] - slot_cumsum[starts]) <= width
        ]
        return starts, hash_windows(self.symbols, width)[starts].view(np.int64)


def build_token_views(texts: pa.Array) -> tuple[TokenView, TokenView]:
    """Build verbatim and template views of the texts, both ignoring case and punctuation.

    Capitalised words are treated as names. Consecutive names collapse into one placeholder, as do
    consecutive numbers or units.
    """
    tokens = _tokenize(texts)
    lower_vocab = pc.utf8_lower(tokens.vocabulary)
    n_tokens = len(tokens.codes)
    hashes = hash_strings(lower_vocab)[tokens.codes]
    verbatim = TokenView(
        tokens, hashes, np.zeros(n_tokens, bool), np.full(n_tokens, FREE, np.int32)
    )

    vocab_types = _classify_tokens(tokens.vocabulary, lower_vocab)
    singular = pc.if_else(
        vocab_types == UNIT, pc.ascii_rtrim(lower_vocab, "s"), lower_vocab
    )
    token_types = vocab_types[tokens.codes]
    text_indices = tokens.owners()
    is_start = (token_types == LITERAL) | (np.diff(token_types, prepend=-1) != 0)
    is_start |= np.diff(text_indices, prepend=-1) != 0
    value_hashes = np.add.reduceat(
        hash_strings(singular)[tokens.codes], np.flatnonzero(is_start)
    )
    token_types = token_types[is_start]
    text_indices = text_indices[is_start]

    slots = np.flatnonzero(token_types)
    slot_keys = value_hashes[slots] ^ mix64(text_indices[slots])
    order = np.argsort(slot_keys, kind="stable")
    sorted_slots = slots[order]
    is_repeat = np.diff(slot_keys[order]) == 0
    back_refs = np.where(token_types == NAME, 0, FREE).astype(np.int32)
    back_refs[sorted_slots[1:][is_repeat]] = np.diff(sorted_slots)[is_repeat]
    # Invert the bits so template window hashes do not collide with verbatim window hashes.
    symbols = ~hashes[is_start]
    symbols[slots] = mix64(token_types[slots])
    return verbatim, TokenView(
        tokens.keep(is_start), symbols, token_types != LITERAL, back_refs
    )


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(texts)
    trimmed = pc.ascii_rtrim(words.vocabulary, ".,;:!?")
    needs_split = pc.invert(pc.match_substring_regex(trimmed, "^[A-Za-zÀ-ÖØ-öø-ÿ]*$"))
    normalized = pa.array(
        [
            unicodedata.normalize("NFKC", word)
            for word in trimmed.filter(needs_split).to_pylist()
        ],
        trimmed.type,
    )
    tokenized = pc.replace_substring_regex(normalized, _TOKEN, r"\1 ")
    return words.respelled(pc.replace_with_mask(trimmed, needs_split, tokenized))


def _classify_tokens(vocabulary: pa.Array, lower_vocab: pa.Array) -> np.ndarray:
    def is_in(terms: list[str]) -> np.ndarray:
        return to_numpy_mask(pc.is_in(lower_vocab, pa.array(terms)))

    is_numeral = to_numpy_mask(
        pc.utf8_is_numeric(pc.utf8_slice_codeunits(lower_vocab, 0, 1))
    )
    is_unit = is_in([*_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS), *_UNIT_SIGNS])
    is_name = to_numpy_mask(
        pc.utf8_is_title(pc.utf8_slice_codeunits(vocabulary, 0, 2))
    ) & ~is_in(_SENTENCE_STARTERS)
    conditions = [is_numeral | is_in(_NUMBER_WORDS), is_unit, is_name]
    return np.select(conditions, [NUMBER, UNIT, NAME], LITERAL).astype(np.int8)
