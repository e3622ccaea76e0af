"""A ``tokenizers`` wrapper that caches token ids per word when doing so preserves the output."""

from __future__ import annotations

import itertools
import re
from array import array

from tokenizers import Tokenizer

_WORD_CACHE_SIZE = 1_000_000

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?]*)")

# A fast path is enabled only if it encodes this text to the same ids as the full tokenizer.
_PROBE = " It's  12 o'clock,\tand\n\nALL is well .\r\nÉtat \x0b\x0c " + " ".join(
    f"{letter}{punct} re{letter}ing{punct}"
    for letter, punct in zip(
        _LATIN_LETTERS, itertools.cycle(["", *".,;:!?", "...", "?!"])
    )
)


class TextEncoder:
    """Encodes UTF-8 texts as packed token ids, appending ``end_id`` to each text.

    Normalization and pre-tokenization dominate a tokenizer's run time. If the tokenizer ignores
    whitespace, each word is encoded once and cached. If it also preprocesses Latin letters
    independently, words made of those letters are passed directly to its model.
    """

    def __init__(self, definition: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self._type, self.id_bytes = ("H", 2) if max_id < 1 << 16 else ("I", 4)
        self._end = self._packed([end_id])
        self._known: dict[bytes, bytes] = {}

        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE, *added])
        for char_map in (
            {ord(letter): self._spelling(letter) for letter in _LATIN_LETTERS},
            None,
        ):
            self._spellings, self._known = char_map, {}
            self._is_wordwise = self._by_words(probe.encode()) == self._whole(probe)
            if self._is_wordwise:
                break

    def __call__(self, text: bytes) -> bytes:
        ids = self._by_words(text) if self._is_wordwise else self._whole(text.decode())
        return ids + self._end

    def _by_words(self, text: bytes) -> bytes:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = text.split()
        for word in itertools.filterfalse(self._known.__contains__, words):
            self._known[word] = self._word(word.decode())
        return b"".join(map(self._known.__getitem__, words))

    def _word(self, word: str) -> bytes:
        if not (match := self._spellings and _PLAIN_WORD.fullmatch(word)):
            return self._whole(word)
        letters, punct = match.groups()
        if punct:
            return self._remembered(letters) + self._remembered(punct)
        tokens = self._model.tokenize(letters.translate(self._spellings))
        return self._packed([token.id for token in tokens])

    def _remembered(self, word: str) -> bytes:
        if (key := word.encode()) not in self._known:
            self._known[key] = self._word(word)
        return self._known[key]

    def _whole(self, text: str) -> bytes:
        return self._packed(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _spelling(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a single letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(letter) if normalizer else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(normalized)
            if pre_tokenizer
            else [(normalized, None)]
        )
        return "".join(part for part, _ in parts)

    def _packed(self, ids: list[int]) -> bytes:
        return array(self._type, ids).tobytes()
