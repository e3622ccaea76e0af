"""Aho-Corasick matching of a weighted lexicon against text normalised to undo obfuscation."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import ahocorasick
import regex

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = {
    **dict(
        zip(
            "АВЕКМНОРСТУХІЈЅавекмнорстухіјѕԁԛԝһӏ", "abekmhopctyxijsabekmhopctyxijsdqwhi"
        )
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεζηικμνορτυχω", "abezhikmnoptyxabeznikmvoptuxw")),
}

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_HOMOGLYPH_PATTERN = regex.compile(f"[{''.join(_HOMOGLYPHS)}]")
_INVISIBLE = regex.compile(r"\p{Cf}+")
_LETTER = regex.compile(r"\p{L}")
# A word may have a leading symbol, symbols inside it, and one or two trailing dollar signs.
# Longer runs of symbols are treated as punctuation.
_WORD = regex.compile(
    r"(?:(?<![@$])[@$])?[\p{L}\p{M}\p{N}]++(?:[@$!]{1,2}[\p{L}\p{M}\p{N}]++)*+(?:\${1,2}(?!\$))?"
)


def fold(text: str | None) -> list[str]:
    """Split text into lowercase words, undoing common obfuscations.

    Applies NFKC normalisation, replaces homoglyphs and removes invisible characters. Leetspeak is
    decoded in words with at least one letter. ``l`` is mapped to ``i``, because ``1`` can stand for
    either. Accents are preserved, because they distinguish words.
    """
    text = text or ""
    if not text.isascii():
        normalised = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
        text = _HOMOGLYPH_PATTERN.sub(lambda match: _HOMOGLYPHS[match[0]], normalised)
    words = []
    for chunk in text.lower().replace("l", "i").split():
        if (stripped := chunk.rstrip(".,")).isalpha():
            words.append(stripped)
        else:
            tokens = _WORD.findall(chunk)
            words += [
                w.translate(_LEETSPEAK_TABLE) if _LETTER.search(w) else w
                for w in tokens
            ]
    return words


def pattern(term: str) -> str:
    """Build the normalised search pattern for a word, phrase or stem. A stem ends in ``*``."""
    return " " + " ".join(fold(term)) + ("" if term.endswith("*") else " ")


class Matcher:
    """Finds any number of patterns in one pass over a text."""

    def __init__(self, patterns: Iterable[str], exceptions: Iterable[str] = ()) -> None:
        self._automaton = ahocorasick.Automaton()
        for is_exception, group in ((False, patterns), (True, exceptions)):
            for key in filter(str.strip, group):
                self._automaton.add_word(key, (key, is_exception))
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> list[str]:
        """Find patterns in normalised words, skipping any inside a longer match or an exception."""
        if not len(self._automaton):
            return []
        raw_matches = self._automaton.iter(f" {' '.join(words)} ")
        spans = sorted(
            (end - len(entry[0]), -end, *entry) for end, entry in raw_matches
        )
        matches, max_end = [], -1
        for _, negated_end, key, is_exception in spans:
            if -negated_end > max_end:
                max_end = -negated_end
                if not is_exception:
                    matches.append(key)
        return matches
