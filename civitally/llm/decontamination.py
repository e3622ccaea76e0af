"""Detect benchmark contamination in documents, including copies with changed numbers, names or units.

Documents and benchmark items are split into sliding token windows, both verbatim and as templates,
and joined on the window hashes. Matches with the same alignment offset form a passage. A passage is
contamination if it is long enough and fills the template consistently: values repeated in the item
are repeated in the passage, and distinct names stay distinct.

The benchmark can be any size. Only a fixed-size Bloom filter of its hashes is sent to every task,
so only the few document windows that pass the filter are shuffled.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_and,
    col,
    collect_list,
    count,
    expr,
    sort_array,
)

from civitally.llm import templates
from civitally.llm.batches import select_keyed_texts, map_chunks
from civitally.operators.joins import broadcast_if_small
from civitally.storage.scratch import materialize

WINDOW_TOKENS = 8
MIN_TOKENS = 13

# The Bloom filter has 2**20 cells of 64 bits. Each hash selects one cell and two bits within it.
_BLOOM_FILTER_CELLS = 1 << 20
_WINDOW_SCHEMA = """
    id bigint, is_template boolean, position int, length int, digest bigint, back array<int>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_TOKENS,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` pair that shares a passage, with ``matched_tokens``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Matching windows of ``window`` tokens
    must cover ``min_tokens`` of the item, or all of a shorter item. Case, punctuation and
    whitespace are ignored. ``is_verbatim`` is true if a match is long enough without placeholders.

    A passage found in several items is attributed to the smallest ``item_id``. Items shorter than
    one window never match, as they are indistinguishable from chance overlap. Null texts and null
    ids never match either. Duplicate rows do not affect the result, and other columns are ignored.
    """
    if not 0 < window <= min_tokens:
        raise ValueError("A window must have between one token and min_tokens")
    # Deduplicate windows across items so that a common prefix does not fan out the join.
    benchmark_index = materialize(
        map_chunks(
            select_keyed_texts(benchmark, "item_id"),
            partial(_extract_windows, window, None),
            _WINDOW_SCHEMA,
        )
        .groupBy("digest", col("position").alias("at"), col("back").alias("expected"))
        .agg(F.min("id").alias("item_id"), F.min("length").alias("item_tokens"))
    )
    doc_windows = map_chunks(
        select_keyed_texts(docs),
        partial(_extract_windows, window, _build_bloom_filter(benchmark_index)),
        _WINDOW_SCHEMA,
    )
    # For a mismatched slot, the position in the item of the earlier mention that it contradicts.
    conflict_sql = f"""coalesce(array_max(transform(expected, (distance, slot) ->
        if(distance IN ({templates.FREE}, back[slot]), NULL, at + slot
            - least(nullif(distance, 0), if(back[slot] > 0, back[slot], NULL))))), -1)"""
    matched_tokens_sql = f"""aggregate(transform(places, (at, i) ->
        least(get(places, i + 1) - at, {window})), 0, (total, step) -> total + step)"""
    matches = (
        doc_windows.join(benchmark_index, "digest")
        .groupBy(col("id").alias("doc_id"), "is_template", "position", "at")
        .agg(
            F.min(expr(conflict_sql)).alias("conflict"),
            F.min("item_id").alias("item_id"),
            F.min("item_tokens").alias("item_tokens"),
        )
    )
    # Each window has the smallest item_id containing it, so the largest of these has the passage.
    passages = matches.groupBy("doc_id", "is_template", expr("position - at")).agg(
        sort_array(collect_list("at")).alias("places"),
        *[F.max(name).alias(name) for name in ("conflict", "item_id", "item_tokens")],
    )
    return (
        passages.withColumn("matched_tokens", expr(matched_tokens_sql))
        .filter(
            f"matched_tokens >= least({min_tokens}, item_tokens) AND conflict < places[0]"
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("matched_tokens").alias("matched_tokens"),
            (~bool_and("is_template")).alias("is_verbatim"),
        )
    )


def flag_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag and the number of matched items.

    ``matched_tokens`` is the length of the longest match from ``find_contamination``, or 0.
    """
    contamination_stats = (
        find_contamination(docs, benchmark)
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"), F.max("matched_tokens").alias("matched_tokens")
        )
    )
    flagged = docs.select("doc_id").join(contamination_stats, "doc_id", "left")
    return flagged.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(matched_tokens, 0) AS matched_tokens",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns."""
    contaminated_ids = broadcast_if_small(
        find_contamination(docs, benchmark).select("doc_id").distinct()
    )
    return docs.join(contaminated_ids, "doc_id", "left_anti").select(docs["*"])


def _build_bloom_filter(benchmark_index: DataFrame) -> np.ndarray:
    bitmask_sql = "shiftleft(1L, int((digest >> 32) & 63)) | shiftleft(1L, int((digest >> 40) & 63))"
    populated_cells = (
        benchmark_index.groupBy(
            expr(f"digest & {_BLOOM_FILTER_CELLS - 1}").alias("cell")
        )
        .agg(bit_or(expr(bitmask_sql)).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(_BLOOM_FILTER_CELLS, np.int64)
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return cells


def _might_contain(cells: np.ndarray, digests: np.ndarray) -> np.ndarray:
    cell_bits = cells[digests & (_BLOOM_FILTER_CELLS - 1)]
    return (cell_bits >> (digests >> 32 & 63)) & (
        cell_bits >> (digests >> 40 & 63)
    ) & 1 == 1


def _extract_windows(
    width: int, cells: np.ndarray | None, chunk: pa.RecordBatch
) -> dict:
    """Extract each text's verbatim and template windows, applying the Bloom filter if given."""
    parts = []
    for is_template, view in zip(
        (False, True), templates.build_token_views(chunk["text"])
    ):
        starts, digests = view.windows(width)
        if cells is not None:
            is_candidate = _might_contain(cells, digests)
            starts = starts[is_candidate]
            digests = digests[is_candidate]
        row_indices = np.searchsorted(view.tokens.bounds, starts, "right") - 1
        parts.append(
            {
                "id": chunk.column(0).to_numpy()[row_indices],
                "is_template": np.full(len(starts), is_template),
                "position": starts - view.tokens.bounds[row_indices],
                "length": view.tokens.lengths()[row_indices],
                "digest": digests,
                "back": view.back[starts[:, None] + np.arange(width)].ravel(),
            }
        )
    columns = {
        name: np.concatenate([part[name] for part in parts]) for name in parts[0]
    }
    return columns | {"back": pa.FixedSizeListArray.from_arrays(columns["back"], width)}
