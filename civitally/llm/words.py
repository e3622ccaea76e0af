"""Split batches of text into flat word arrays and compute 64-bit word and n-gram hashes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# SplitMix64 constants.
_STEP = 0x9E3779B97F4A7C15
_SCRAMBLE_1 = 0xBF58476D1CE4E5B9
_SCRAMBLE_2 = 0x94D049BB133111EB

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1``."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))[codes]


def to_numpy_mask(mask: pa.Array) -> np.ndarray:
    """Convert an Arrow boolean array without nulls to a NumPy mask."""
    return mask.to_numpy(zero_copy_only=False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += _STEP
    for shift, multiplier in ((30, _SCRAMBLE_1), (27, _SCRAMBLE_2)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data buffer and byte offsets of a string array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, processing it in 8-byte blocks."""
    data, bounds = string_bytes(strings)
    n_blocks = np.diff(bounds) // 8 + 1
    starts = np.repeat(bounds[:-1], n_blocks) + 8 * concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    remaining = np.repeat(bounds[1:], n_blocks) - starts
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    block_hashes = mix64(
        mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)])
        ^ remaining.view(np.uint64)
    )
    return np.add.reduceat(block_hashes, lengths_to_offsets(n_blocks)[:-1])


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each position, zero-padding past the end."""
    window_hashes = hashes.astype(np.uint64)
    for offset in range(1, width):
        window_hashes *= _STEP
        window_hashes[:-offset] += hashes[offset:]
    return mix64(window_hashes)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths())

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]

    def run_starts(self, width: int) -> np.ndarray:
        """Return the start of every window of ``width`` words that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(self.lengths() - width + 1, 0)
        )

    def keep(self, mask: np.ndarray) -> Words:
        """Filter to the words where ``mask`` is true."""
        n_dropped = np.searchsorted(np.flatnonzero(~mask), self.bounds)
        return Words(self.vocabulary, self.codes[mask], self.bounds - n_dropped)

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace each vocabulary entry with the zero or more words in its replacement string.

        This lets expensive string functions run once per distinct word.
        """
        new_words = split_words(replacements)
        counts = new_words.lengths()[self.codes]
        codes = new_words.codes[concat_ranges(new_words.bounds[self.codes], counts)]
        return Words(
            new_words.vocabulary, codes, lengths_to_offsets(counts)[self.bounds]
        )

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words in each range of positions with single spaces."""
        words = self.vocabulary.take(self.codes[concat_ranges(starts, lengths)])
        return pc.binary_join(
            pa.ListArray.from_arrays(lengths_to_offsets(lengths), words), " "
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, consistent with ``WORD_PATTERN``. Nulls yield no words."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    encoded = parts.flatten().dictionary_encode()
    bounds = lengths_to_offsets(parts.value_lengths().to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), bounds)
    empty_code = encoded.dictionary.index("").as_py()
    return words if empty_code < 0 else words.keep(words.codes != empty_code)


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased first. A text with fewer than ``width`` words forms a single
    shingle; a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = words.lengths()
    starts = lengths_to_offsets(lengths + width)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], lengths)] = words.hashes()
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    shingles = hash_windows(padded_hashes, width)[
        concat_ranges(starts[:-1], counts)
    ].view(np.int64)
    bounds = lengths_to_offsets(counts)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[bounds[:-1][counts > 0]] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first)[bounds], shingles[is_first]
    )
