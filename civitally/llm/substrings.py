"""Substring deduplication across a corpus using relative Lempel-Ziv parsing.

The reference is the corpus itself, split into blocks of a few dozen words. Parsing every document
against every block would be quadratic, so an index selects candidate blocks for each document:

1. Every window of words has an *anchor*, a shorter n-gram shared by all identical windows.
   The index maps each anchor to its first occurrence and has about one entry per seven words.
2. Each document is joined to the blocks around the first occurrences of its anchors, then
   factorized greedily against them and its own preceding text. Factors at least one window long
   are duplicates.
3. A window that contains a repeated anchor but crosses a factor boundary differs from the first
   occurrence, but may match a later one. That match must also cross a boundary, so comparing
   these few boundary windows with each other finds all remaining duplicates.

Even a passage in a third of all documents costs only one index entry and one join, whose skewed
partitions Spark can split.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    min_by,
    sort_array,
    struct,
)

from civitally.llm import lempel_ziv
from civitally.llm.batches import (
    select_keyed_texts,
    map_chunks,
    struct_of,
    make_text_udf,
)
from civitally.llm.workspace import Store, release_shuffles, workspace
from civitally.operators.joins import broadcast_if_small
from civitally.storage.scratch import materialize

WINDOW_WORDS = 20

_FACTOR_SCHEMA = (
    "doc_id bigint, start int, length int, source_id bigint, source_start int"
)
_REMOVAL_SCHEMA = "text string, n_words bigint, n_removed bigint, spans array<struct<start int, end int>>"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def find_repeated_factors(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Find word spans (factors) that duplicate earlier text, covering every duplicate window.

    The ``length`` words at zero-based offset ``start`` in ``doc_id`` match those at
    ``source_start`` in ``source_id``, which has a smaller id or is earlier in the same document.
    Factors may overlap. Boundary windows are compared by 128-bit hash, all others word by word.
    Rows whose ``doc_id`` is null or maps to multiple distinct texts are excluded.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    spark = docs.sparkSession
    docs = _drop_conflicting_ids(select_keyed_texts(docs))
    with workspace(spark, "substrings") as store:
        seeds = store(_find_seed_blocks(docs, window, store))
        release_shuffles(spark)
        blocks = store(_reference_blocks(docs, seeds))
        release_shuffles(spark)
        references = (
            seeds.join(blocks, ["source_id", "block"])
            .groupBy("doc_id")
            .agg(
                sort_array(collect_set(struct(*blocks.columns))).alias("blocks"),
                collect_set("position").alias("seeds"),
            )
        )
        parsed = store(
            map_chunks(
                docs.join(references.hint("merge"), "doc_id", "left"),
                partial(lempel_ziv.parse, window),
                f"{_FACTOR_SCHEMA}, anchor bigint, digest bigint",
            )
        )
        release_shuffles(spark)
        factors = parsed.filter("source_id IS NOT NULL").drop("anchor", "digest")
        boundary_windows = parsed.filter("source_id IS NULL").drop(
            "source_id", "source_start"
        )
        duplicates = _with_first_occurrence(
            boundary_windows, ["anchor", "digest"], "start", store
        )
        return materialize(factors.union(duplicates.select(*factors.columns)))


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the
    original input, so the first occurrence is kept. Each word is removed with its trailing
    whitespace; the rest of the text is unchanged. Adds or replaces ``n_words``, ``n_removed`` and
    ``spans`` (the removed word ranges, zero-based and end-exclusive), and keeps all other columns.

    No rows are dropped. Null text stays null and has zero words; text shorter than a window is
    unchanged. A ``doc_id`` identifies one text, so rows that share it are not deduplicated against
    each other and get the same result. Rows whose id is null or maps to multiple distinct texts
    are left unchanged and are never used as a match source.
    """
    duplicate_spans = (
        find_repeated_factors(docs, window)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(struct("start", "length"))).alias("spans"))
    )
    release_shuffles(docs.sparkSession)
    deduped = make_text_udf(_remove_spans_batch, _REMOVAL_SCHEMA)(
        col("text").cast("string"), "spans"
    )
    output_cols = "text", "n_words", "n_removed", "spans"
    # Without the explode, a downstream filter would re-evaluate the UDF on each text, using a
    # second Python worker per task.
    return (
        docs.drop("n_words", "n_removed", "spans")
        .join(duplicate_spans.hint("merge"), "doc_id", "left")
        .withColumn("spans", explode(array(deduped)))
        .withColumns({name: col("spans")[name] for name in output_cols})
    )


def _drop_conflicting_ids(docs: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` has multiple distinct texts. Only duplicate ids are checked."""
    duplicate_ids = broadcast_if_small(
        docs.groupBy("doc_id").count().filter("count > 1")
    )
    conflicting_ids = (
        docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(expr("min(xxhash64(text)) <> max(xxhash64(text)) AS differs"))
        .filter("differs")
    )
    return docs.join(broadcast_if_small(conflicting_ids), "doc_id", "left_anti")


def _with_first_occurrence(
    df: DataFrame, keys: list[str], pos_col: str, store: Store
) -> DataFrame:
    """Return rows whose keys occur in an earlier document, with the first occurrence as source."""
    first_occurrences = (
        df.groupBy(*keys)
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by(pos_col, "doc_id").alias("source_start"),
            F.max("doc_id").alias("last_id"),
        )
        .filter("source_id < last_id")
        .drop("last_id")
    )
    return df.join(store(first_occurrences).hint("merge"), keys).filter(
        "source_id < doc_id"
    )


def _find_seed_blocks(docs: DataFrame, window: int, store: Store) -> DataFrame:
    """Find candidate blocks in earlier documents for the windows around each repeated anchor."""
    index_fn = partial(lempel_ziv.index_anchors, window)
    anchors = store(
        map_chunks(docs, index_fn, "anchor bigint, doc_id bigint, position int")
    )
    lookback = window - lempel_ziv.anchor_width(window)
    block_size = lempel_ziv.BLOCK_WORDS
    first_pos = f"greatest(source_start - {lookback}, 0)"
    last_pos = f"(source_start + {window - 1})"
    return _with_first_occurrence(anchors, ["anchor"], "position", store).selectExpr(
        "doc_id",
        "position",
        "source_id",
        f"explode(sequence({first_pos} div {block_size}, {last_pos} div {block_size})) AS block",
    )


def _reference_blocks(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Extract the words of each distinct block referenced by a seed."""
    required_blocks = seeds.groupBy(col("source_id").alias("doc_id")).agg(
        collect_set("block").alias("blocks")
    )
    source_docs = docs.join(required_blocks.hint("merge"), "doc_id")
    schema = "source_id bigint, block bigint, words string"
    return map_chunks(source_docs, lempel_ziv.cut_blocks, schema)


def _remove_spans_batch(texts: pa.Array, factors: pa.Array) -> pa.Array:
    rows = zip(texts.cast(pa.binary()).to_pylist(), factors.to_pylist())
    deduped, counts, spans = zip(
        *(_remove_spans(text, matches or []) for text, matches in rows)
    )
    return struct_of(
        text=pa.array(deduped, pa.string()),
        n_words=pa.array(counts),
        n_removed=pa.array(
            [sum(end - start for start, end in doc_spans) for doc_spans in spans]
        ),
        spans=pa.array(spans, _SPANS_TYPE),
    )


def _remove_spans(
    text: bytes | None, factors: list[dict]
) -> tuple[bytes | None, int, list[tuple]]:
    """Remove sorted factors and return the remaining text, original word count and merged spans."""
    if not text:
        return text, 0, []
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words, spans = len(word_starts) - 1, []
    for factor in factors:
        start = factor["start"]
        end = min(factor["start"] + factor["length"], n_words)
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        elif start < end:
            spans.append((start, end))
    offsets = [
        0,
        *(word_starts[word_idx] for span in spans for word_idx in span),
        len(text),
    ]
    return (
        b"".join(text[a:b] for a, b in zip(offsets[::2], offsets[1::2])),
        n_words,
        spans,
    )
