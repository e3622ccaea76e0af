"""Word-level relative Lempel-Ziv parsing of a chunk of documents."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civitally.llm.words import (
    Words,
    lengths_to_offsets,
    first_occurrence_indices,
    hash_windows,
    mix64,
    split_words,
)

BLOCK_WORDS = 32


def anchor_width(window: int) -> int:
    """Return the words per anchor. Longer anchors have fewer chance matches, but more are needed."""
    return max(1, 2 * window // 5)


class _Anchors(NamedTuple):
    """Anchors (minimizers) for a set of windows. Adjacent windows usually share an anchor."""

    at: np.ndarray
    hashes: np.ndarray
    windows: np.ndarray


def _select_anchors(
    word_hashes: np.ndarray, starts: np.ndarray, window: int
) -> _Anchors:
    """Select each window's anchor: its leftmost minimum-hash n-gram of ``anchor_width`` words.

    The anchor depends only on the window's words, so identical windows have it at the same offset.
    """
    width = anchor_width(window)
    ngram_hashes = hash_windows(word_hashes, width)
    min_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    covered, ngrams_per_window = 1, window - width + 1
    while step := min(covered, ngrams_per_window - covered):
        min_keys[:-step] = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    positions = min_keys[starts].astype(np.uint32).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
    return _Anchors(
        positions[run_starts],
        ngram_hashes[positions[run_starts]],
        np.diff(run_starts, append=len(positions)),
    )


def index_anchors(window: int, chunk: pa.RecordBatch) -> dict:
    """Return each document's distinct anchors with the ``position`` of their first occurrence."""
    words = split_words(chunk["text"])
    anchors = _select_anchors(words.hashes(), words.run_starts(window), window)
    row_indices = words.owners()[anchors.at]
    is_first = first_occurrence_indices(
        anchors.hashes ^ mix64(row_indices)
    ) == np.arange(len(row_indices))
    return {
        "anchor": anchors.hashes[is_first].view(np.int64),
        "doc_id": chunk["doc_id"].take(row_indices[is_first]),
        "position": (anchors.at - words.bounds[row_indices])[is_first],
    }


def cut_blocks(chunk: pa.RecordBatch) -> dict:
    """Extract the words of each block listed in ``blocks``, truncated at the end of the document."""
    words = split_words(chunk["text"])
    row_indices = pc.list_parent_indices(chunk["blocks"]).to_numpy()
    block_numbers = chunk["blocks"].flatten().to_numpy()
    starts = words.bounds[row_indices] + BLOCK_WORDS * block_numbers
    lengths = np.clip(words.bounds[row_indices + 1] - starts, 0, BLOCK_WORDS)
    return {
        "source_id": chunk["doc_id"].take(row_indices),
        "block": block_numbers,
        "words": words.joined(starts, lengths),
    }


class _PassageLayout(NamedTuple):
    """Passages concatenated into one word sequence: each document's references, then its own text.

    For each passage, ``reader`` is the chunk row index of the document being parsed, ``doc_id`` is
    the source document, ``position`` is the passage's word offset in that source, and ``is_own``
    is true for the parsed document's own text.
    """

    words: Words
    reader: np.ndarray
    doc_id: np.ndarray
    position: np.ndarray
    is_own: np.ndarray

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map sequence offsets to document ids and word positions within those documents."""
        passage = np.searchsorted(self.words.bounds, offsets, "right") - 1
        return (
            self.doc_id[passage],
            offsets - self.words.bounds[passage] + self.position[passage],
        )


def _build_layout(chunk: pa.RecordBatch) -> _PassageLayout:
    blocks = chunk["blocks"].flatten()
    row_indices = np.arange(len(chunk))
    target_rows = np.concatenate(
        [pc.list_parent_indices(chunk["blocks"]).to_numpy(), row_indices]
    )
    order = np.argsort(target_rows, kind="stable")
    target_rows = target_rows[order]
    is_own = order >= len(blocks)
    doc_id = np.concatenate([blocks.field("source_id"), chunk["doc_id"]])[order]
    block_numbers = np.concatenate([blocks.field("block"), np.zeros_like(row_indices)])[
        order
    ]
    words = split_words(
        pa.concat_arrays([blocks.field("words"), chunk["text"]]).take(order)
    )
    # Merge consecutive blocks from the same source into one passage so that factors can span them.
    is_passage_start = is_own | np.append(True, is_own[:-1])
    is_passage_start[1:] |= (doc_id[1:] != doc_id[:-1]) | (np.diff(block_numbers) != 1)
    passages = words._replace(bounds=words.bounds[np.append(is_passage_start, True)])
    position = BLOCK_WORDS * block_numbers[is_passage_start]
    return _PassageLayout(
        passages,
        target_rows[is_passage_start],
        doc_id[is_passage_start],
        position,
        is_own[is_passage_start],
    )


def parse(window: int, chunk: pa.RecordBatch) -> dict:
    """Factorise each ``text`` against its reference ``blocks`` and its own preceding words.

    Output rows with a ``source_id`` are factors of at least ``window`` words. The other rows are
    unresolved windows: no factor covers them, but their anchor has occurred earlier, either because
    it is one of the ``seeds`` or because it repeats within the document. These windows cross a
    match boundary and include their hashes for later verification.
    """
    layout = _build_layout(chunk)
    word_hashes = layout.words.hashes()
    starts = layout.words.run_starts(window)
    passage = layout.words.owners()[starts]
    salts = mix64(layout.reader)[passage]
    hashes = hash_windows(word_hashes, window)[starts]
    first_starts = starts[first_occurrence_indices(hashes ^ salts)]
    is_own = layout.is_own[passage]
    starts = starts[is_own]
    salts = salts[is_own]
    hashes = hashes[is_own]
    first_starts = first_starts[is_own]
    is_matched = first_starts < starts
    factor_starts, sources, lengths = _greedy_factors(
        layout.words, starts[is_matched], first_starts[is_matched], window
    )

    anchors = _select_anchors(word_hashes, starts, window)
    first_anchor_starts = anchors.at[
        first_occurrence_indices(
            anchors.hashes ^ salts[lengths_to_offsets(anchors.windows)[:-1]]
        )
    ]
    is_seed = np.zeros(len(word_hashes) + 1, bool)
    text_starts = layout.words.bounds[:-1][layout.is_own]
    seeds = (
        text_starts[pc.list_parent_indices(chunk["seeds"])] + chunk["seeds"].flatten()
    )
    is_seed[np.minimum(seeds, len(word_hashes))] = True
    is_unresolved = (
        np.repeat(
            is_seed[first_anchor_starts] | (first_anchor_starts < anchors.at),
            anchors.windows,
        )
        & ~is_matched
    )

    unresolved_count = int(is_unresolved.sum())
    doc_id, start = layout.locate(
        np.concatenate([factor_starts, starts[is_unresolved]])
    )
    source_id, source_start = layout.locate(sources)
    null_sources = pa.nulls(unresolved_count, pa.int64())
    null_hashes = pa.nulls(len(factor_starts), pa.int64())
    anchor_hashes = np.repeat(anchors.hashes, anchors.windows)
    return {
        "doc_id": doc_id,
        "start": start,
        "length": np.concatenate([lengths, np.full(unresolved_count, window)]),
        "source_id": pa.concat_arrays([pa.array(source_id), null_sources]),
        "source_start": pa.concat_arrays([pa.array(source_start), null_sources]),
        "anchor": pa.concat_arrays(
            [null_hashes, pa.array(anchor_hashes[is_unresolved].view(np.int64))]
        ),
        "digest": pa.concat_arrays(
            [null_hashes, pa.array(hashes[is_unresolved].view(np.int64))]
        ),
    }


def _greedy_factors(
    words: Words, starts: np.ndarray, sources: np.ndarray, window: int
) -> np.ndarray:
    """Return each factor's start, source and length, given windows with hash matches at ``sources``.

    Each factor is extended while the words match. The next factor starts at the first window that
    crosses its end, rather than after it, because a repeat may span the boundary of two factors.
    """
    remaining_words = np.repeat(words.bounds[1:], words.lengths()) - np.arange(
        len(words.codes)
    )
    factors, index = [], 0
    while index < len(starts):
        start = int(starts[index])
        source = int(sources[index])
        length = _common_prefix_length(
            words.codes,
            start,
            source,
            int(min(remaining_words[start], remaining_words[source])),
        )
        if length >= window:
            factors.append((start, source, length))
        index += max(1, length - window + 1)
    return np.array(factors, np.int64).reshape(-1, 3).T


def _common_prefix_length(codes: np.ndarray, left: int, right: int, limit: int) -> int:
    """Return the common prefix length at two offsets, up to ``limit``. Cost is linear in the result."""
    matched = 0
    while matched < limit:
        end = min(limit, 4 * matched + 256)
        mismatches = (
            codes[left + matched : left + end] != codes[right + matched : right + end]
        )
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return matched + first_mismatch
        matched = end
    return limit
