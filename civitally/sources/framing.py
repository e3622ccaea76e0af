"""Detect CSV record boundaries in blocks of lines. Runs on Arrow arrays inside the scan tasks.

A multiline record spans from one line with an odd number of quotes to the next, so only those lines
and the ones between them are inspected. If they do not form a well-quoted record, each line becomes
a separate record, so a truncated record does not corrupt its neighbours.
"""

from __future__ import annotations

import enum
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civitally.functions.csv_records import CLOSING_LINE, INNER_LINE, OPENING_LINE

# Size limit for buffered lines, since a longer record would not fit in a row.
LONGEST_RECORD_BYTES = 1 << 30


class FragmentRole(enum.IntEnum):
    """The role of a fragment (one or more lines) in a block whose boundaries may split records."""

    RECORD = 0
    # A line that continues a record started in an earlier block.
    HEAD = 1
    # A line at or after an opening quote that is still unclosed at the end of the block.
    TAIL = 2


class FramedRecords(NamedTuple):
    """Record texts and their starting line numbers."""

    starts: np.ndarray
    texts: pa.Array


def frame_file(blocks: Iterable[pa.Array]) -> Iterator[FramedRecords]:
    """Yield the records of an entire file from its consecutive blocks of lines.

    Raises:
        ValueError: if a well-quoted record is too long to fit in a row.
    """
    pending: list[FramedRecords] = []
    pending_bytes = offset = 0
    for lines in blocks:
        odd_indices = _find_odd_quote_lines(lines)
        start = 0
        head_end = _count_continuation_lines(lines, odd_indices) if pending_bytes else 0
        if head_end and not len(odd_indices):
            tail_start = 0
        else:
            if head_end:
                if pending_bytes > LONGEST_RECORD_BYTES:
                    raise ValueError(
                        f"The CSV record that ends at line {offset + head_end} is too long"
                    )
                merged = pa.concat_arrays(
                    [*(part.texts for part in pending), lines[:head_end]]
                )
                pending, start = [
                    FramedRecords(
                        pending[0].starts[:1], _join_lines(merged, [0, len(merged)])
                    )
                ], head_end
            yield from pending
            bounds = _find_record_bounds(lines, odd_indices, start)
            yield FramedRecords(offset + bounds[:-1], _join_lines(lines, bounds))
            pending, pending_bytes, tail_start = [], 0, bounds[-1]
        if tail_start < len(lines):
            pending.append(
                FramedRecords(
                    offset + np.arange(tail_start, len(lines)), lines[tail_start:]
                )
            )
            pending_bytes += lines[tail_start:].nbytes
        if pending_bytes > LONGEST_RECORD_BYTES:
            yield from pending
            pending = []
        offset += len(lines)
    yield from pending


def frame_block(lines: pa.Array) -> tuple[FramedRecords, pa.Array, pa.Array]:
    """Frame a block for both possible initial states: between records and inside a record.

    Returns the fragments from both framings, followed by each fragment's ``FragmentRole`` in the
    first and in the second (null where it does not occur). Nearly all fragments occur in both.
    """
    odd_indices = _find_odd_quote_lines(lines)
    num_lines = len(lines)
    head_end = _count_continuation_lines(lines, odd_indices)
    framings = []
    for start in dict.fromkeys([0, head_end]):
        bounds = _find_record_bounds(lines, odd_indices, start)
        role_counts = [start, len(bounds) - 1, num_lines - bounds[-1]]
        roles = np.repeat(
            np.int8([FragmentRole.HEAD, FragmentRole.RECORD, FragmentRole.TAIL]),
            role_counts,
        )
        bounds = np.concatenate(
            [np.arange(start), bounds, np.arange(bounds[-1], num_lines) + 1]
        )
        framings.append(
            (
                bounds[:-1] * (num_lines + 1) + bounds[1:],
                _join_lines(lines, bounds),
                roles,
            )
        )

    unique_keys, first_indices = np.unique(
        np.concatenate([keys for keys, _, _ in framings]), return_index=True
    )
    texts = pa.concat_arrays([fragments for _, fragments, _ in framings]).take(
        first_indices
    )
    aligned_roles = [
        pa.array(roles).take(pc.index_in(unique_keys, pa.array(keys)))
        for keys, _, roles in framings
    ]
    inside_roles = (
        aligned_roles[1] if head_end else pa.nulls(len(unique_keys), pa.int8())
    )
    return (
        FramedRecords(unique_keys // (num_lines + 1), texts),
        aligned_roles[0],
        inside_roles,
    )


def _find_odd_quote_lines(lines: pa.Array) -> np.ndarray:
    _, offsets, data = lines.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(lines) + 1, 4 * lines.offset)
    quote_offsets = np.flatnonzero(
        np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] == ord('"')
    )
    return np.flatnonzero(
        np.diff(np.searchsorted(quote_offsets, bounds - bounds[0])) % 2
    )


def _match(lines: pa.Array, pattern: str) -> np.ndarray:
    # Arrow's RE2 engine never backtracks and has no possessive quantifiers or atomic groups.
    re2_pattern = pattern.replace("*+", "*").replace("++", "+").replace("(?>", "(?:")
    return pc.match_substring_regex(lines, rf"\A(?:{re2_pattern})\z").to_numpy(
        zero_copy_only=False
    )


def _count_continuation_lines(lines: pa.Array, odd_indices: np.ndarray) -> int:
    """Count the leading lines that could continue an earlier block's open record; 0 if none can."""
    if len(odd_indices) and not _match(lines.take(odd_indices[:1]), CLOSING_LINE)[0]:
        return 0
    end = int(odd_indices[0]) if len(odd_indices) else len(lines)
    # Check a short prefix first, since it is almost always enough to decide.
    is_continuation = all(
        _match(lines[:count], INNER_LINE).all() for count in (min(end, 64), end)
    )
    return min(end + 1, len(lines)) if is_continuation else 0


def _find_record_bounds(
    lines: pa.Array, odd_indices: np.ndarray, start: int
) -> np.ndarray:
    """Return record start indices from ``start`` onward, plus the last record's exclusive end."""
    num_lines = len(lines)
    odd_indices = odd_indices[odd_indices >= start]
    if not len(odd_indices):
        return np.arange(start, num_lines + 1)
    # Span ``i`` runs from odd-quote line ``i`` to the next one, or to the end of the block.
    is_quoted = _match(lines.take(odd_indices), OPENING_LINE)
    is_quoted[:-1] &= _match(lines.take(odd_indices[1:]), CLOSING_LINE)
    preceding_span = np.searchsorted(odd_indices, np.arange(num_lines + 1)) - 1
    is_inner = np.append(is_quoted, False)[preceding_span[:-1]]
    is_inner[odd_indices] = False
    inner_indices = np.flatnonzero(is_inner)
    is_quoted[
        preceding_span[inner_indices[~_match(lines.take(inner_indices), INNER_LINE)]]
    ] = False
    # A line that closes a record cannot also open one, so keep every other span in an adjacent run.
    spans = np.arange(len(odd_indices))
    is_quoted &= (
        spans - np.maximum.accumulate(np.where(is_quoted, -1, spans))
    ) % 2 == 1
    return start + np.flatnonzero(~np.append(is_quoted, False)[preceding_span[start:]])


def _join_lines(lines: pa.Array, bounds: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, lines), "\n")
