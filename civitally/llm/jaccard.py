"""Exact Jaccard self-join on word shingles, implemented as a blocked sparse matrix product.

If ``A`` is the document-by-shingle incidence matrix, ``A @ A.T`` counts the shingles shared by each
pair. For a threshold ``t``, a set of size ``s`` can only match sets of size ``t*s`` to ``s/t``, and
must share at least ``t*s`` shingles with them. These bounds are used to prune the product:

1. A row is pruned once more than ``s - t*s`` of its columns are known to be unique to it. One block
   of columns is enough to prune most documents, so their other columns are never shuffled.
2. Identical rows are deduplicated, and columns with a single entry are dropped.
3. Similar rows are grouped into blocks of bounded size. A row is multiplied with a block only if
   their sizes allow a match (length filter) and their ``s - t*s + 1`` rarest columns overlap
   (prefix filter).
4. Each tile of the product runs in one task. It accumulates overlap counts, drops pairs below the
   threshold, and returns each row's link count and a spanning forest instead of the pairs.

Exact duplicates take linear work. Counting links among many distinct near-duplicates of one text
takes quadratic work, which is spread over as many tiles as needed.
"""

from __future__ import annotations

import hashlib
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cardinality,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from civitally.llm.batches import select_keyed_texts, map_chunks, map_groups
from civitally.llm.sparse_product import overlap_counts
from civitally.llm.words import shingle_sets
from civitally.llm.workspace import Store, release_shuffles, workspace
from civitally.operators.components import connected_components, find_component_roots
from civitally.operators.joins import broadcast_if_small
from civitally.storage.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_ROWS = 1024

# When sizing blocks, a row with more entries than this counts as multiple rows.
_ENTRIES_PER_ROW = 512


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``threshold``, which is rounded to six decimals and compared using integer arithmetic. Shingles
    are identified by 64-bit hashes. ``component_id`` is the smallest ``doc_id`` in the connected
    component. Words are split on ASCII whitespace, and A to Z are lowercased.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have no
    shingles and no links. Rows that share a ``doc_id`` are compared and returned individually, so
    repeated rows count as duplicates of each other. Rows with a null ``doc_id`` are dropped.
    Other columns are ignored.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must be in (0, 1] and a shingle must have a word"
        )
    spark = docs.sparkSession
    docs = select_keyed_texts(docs)
    min_similarity = Fraction(f"{threshold:.6f}")
    with workspace(spark, "jaccard") as store:
        pruned_docs = store(_find_prunable_docs(docs, shingle_words, min_similarity))
        release_shuffles(spark)
        doc_shingles = store(
            map_chunks(
                docs.join(pruned_docs.hint("merge"), "doc_id", "left_anti"),
                partial(_build_shingle_sets, shingle_words),
                "doc_id bigint, size bigint, digest binary, shingles array<bigint>",
            )
        )
        release_shuffles(spark)
        distinct_sets = store(
            doc_shingles.filter("size > 0")
            .groupBy("digest", "size")
            .agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                first("shingles").alias("shingles"),
            )
            .withColumn("row_id", monotonically_increasing_id())
        )
        matrix = _assign_blocks(
            _filter_shared_columns(distinct_sets, min_similarity, store),
            block_rows,
            store,
        )
        release_shuffles(spark)
        tiles = _build_tiles(matrix, min_similarity, store).groupBy(
            "left_block", "right_block"
        )
        links = store(
            map_groups(
                tiles,
                partial(_find_tile_links, min_similarity),
                "row_id bigint, root bigint, links bigint",
            )
        )
        components = _assign_components(distinct_sets, links, store)
        degrees = links.groupBy("row_id").agg(F.sum("links").alias("links"))
        set_results = store(
            distinct_sets.join(components, "row_id", "left")
            .join(degrees, "row_id", "left")
            .selectExpr(
                "digest",
                "coalesce(component_id, first_id) AS component_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        doc_results = doc_shingles.join(set_results, "digest", "left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
        return materialize(
            doc_results.union(pruned_docs.selectExpr("doc_id", "size", "doc_id", "0L"))
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``doc_id`` is null or the smallest in its component, with all columns.

    Rows with the same ``doc_id`` and text are deduplicated to one arbitrary row. An id with several
    texts keeps all of them if it is the smallest id in the component of any one of them.
    """
    duplicate_ids = materialize(
        jaccard_join(docs, shingle_words, threshold)
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id = component_id) AS is_first"), count("*").alias("rows")
        )
        .filter("NOT is_first OR rows > 1")
    )

    def filter_by_ids(ids: DataFrame, join_type: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids.select("doc_id")), "doc_id", join_type
        ).select(docs["*"])

    # Only rows with repeated ids are shuffled for deduplication.
    deduplicated = filter_by_ids(
        duplicate_ids.filter("is_first"), "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return filter_by_ids(duplicate_ids, "left_anti").union(deduplicated)


def _assign_components(
    distinct_sets: DataFrame, links: DataFrame, store: Store
) -> DataFrame:
    """Map each ``row_id`` to the smallest ``doc_id`` in its connected component."""
    forest = links.filter("row_id <> root").select("row_id", "root")
    roots = connected_components(forest).toDF("row_id", "root")
    members = store(
        distinct_sets.join(roots, "row_id", "left").selectExpr(
            "row_id", "first_id", "coalesce(root, row_id) AS root"
        )
    )
    component_ids = store(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return members.join(component_ids, "root").select("row_id", "component_id")


def _min_overlap_sql(least: Fraction) -> str:
    """Build SQL for the minimum overlap a set of ``size`` needs to reach similarity ``least``."""
    return f"((size * {least.numerator} + {least.denominator - 1}) div {least.denominator})"


def _find_prunable_docs(
    docs: DataFrame, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return ``doc_id`` and ``size`` for rows with too many unique shingles in the first block.

    The block covers twice the fraction of columns that may be unique to a linked row. Rows are
    identified by ``doc_id`` here, so duplicate ids cannot be pruned safely and are excluded.
    """
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    extract_first_block = partial(
        _entries_in_block, shingle_words, float(2 * (1 - least))
    )
    return (
        map_chunks(
            docs, extract_first_block, "shingle bigint, doc_id bigint, size bigint"
        )
        .groupBy("shingle")
        .agg(
            count("*").alias("rows"),
            *[F.min(name).alias(name) for name in ("doc_id", "size")],
        )
        .filter("rows = 1")
        .groupBy("doc_id", "size")
        .count()
        .filter(f"size - count < {_min_overlap_sql(least)}")
        .drop("count")
        .join(duplicate_ids, "doc_id", "left_anti")
    )


def _entries_in_block(shingle_words: int, share: float, chunk: pa.RecordBatch) -> dict:
    doc_shingles = shingle_sets(chunk["text"], shingle_words)
    shingles = doc_shingles.flatten().to_numpy()
    in_block = shingles.astype(np.uint16) < share * (1 << 16)
    row_indices = pc.list_parent_indices(doc_shingles).to_numpy()[in_block]
    return {
        "shingle": shingles[in_block],
        "doc_id": chunk["doc_id"].take(row_indices),
        "size": doc_shingles.value_lengths().take(row_indices),
    }


def _build_shingle_sets(shingle_words: int, chunk: pa.RecordBatch) -> dict:
    doc_shingles = shingle_sets(chunk["text"], shingle_words)
    rows = np.split(
        doc_shingles.flatten().to_numpy(), doc_shingles.offsets.to_numpy()[1:-1]
    )
    return {
        "doc_id": chunk["doc_id"],
        "size": doc_shingles.value_lengths(),
        "digest": [
            hashlib.blake2b(row.tobytes(), digest_size=16).digest() for row in rows
        ],
        "shingles": doc_shingles,
    }


def _filter_shared_columns(
    distinct_sets: DataFrame, least: Fraction, store: Store
) -> DataFrame:
    """Keep rows with enough shared shingles, and list those shingles in ``columns``, rarest first.

    Two rows can only be linked if their first ``prefix`` columns overlap.
    """
    entries = distinct_sets.select(
        "row_id", "size", "copies", explode("shingles").alias("shingle")
    )
    shared_shingles = store(entries.groupBy("shingle").count().filter("count > 1"))
    release_shuffles(distinct_sets.sparkSession)
    sorted_by_frequency = sort_array(collect_list(struct("count", "shingle")))
    return store(
        entries.join(shared_shingles.hint("merge"), "shingle")
        .repartition("row_id")
        .groupBy("row_id", "size", "copies")
        .agg(sorted_by_frequency["shingle"].alias("columns"))
        .withColumn(
            "prefix", expr(f"int(cardinality(columns) - {_min_overlap_sql(least)} + 1)")
        )
        .filter("prefix > 0")
    )


def _assign_blocks(rows: DataFrame, block_rows: int, store: Store) -> DataFrame:
    """Assign each row a ``block``, grouping similar rows to minimise the number of tiles.

    The assignment does not affect correctness. Near-duplicates differ in their rare columns, so
    they usually share the minimum of the remaining columns, which serves as the blocking key.
    """
    rows = rows.withColumn(
        "family", expr("array_min(slice(columns, prefix, int(size)))")
    )
    weighted_row_count = F.sum(
        greatest(cardinality("columns") / _ENTRIES_PER_ROW, lit(1))
    )
    salt_counts = rows.groupBy("family").agg(
        ceil(weighted_row_count / block_rows).alias("salts")
    )
    block_id = xxhash64("family", pmod(xxhash64("row_id"), "salts"))
    salted = rows.join(store(salt_counts.filter("salts > 1")), "family", "left")
    return salted.withColumn("block", block_id).drop("family", "salts")


def _build_tiles(matrix: DataFrame, least: Fraction, store: Store) -> DataFrame:
    """Replicate each row once per block that may contain a match, including its own block."""
    prefixes = matrix.selectExpr(
        "row_id", "size", "block", "explode(slice(columns, 1, prefix)) AS shingle"
    )
    prefix_index = store(
        prefixes.groupBy("shingle", col("block").alias("other")).agg(
            count("*").alias("rows"),
            F.min("size").alias("low"),
            F.max("size").alias("high"),
        )
    )
    candidate_blocks = (
        prefixes.join(prefix_index.hint("merge"), "shingle")
        .filter("block <> other OR rows > 1")
        .filter(f"high * {least.denominator} >= size * {least.numerator}")
        .filter(f"size * {least.denominator} >= low * {least.numerator}")
        .select("row_id", "other")
        .distinct()
    )
    return matrix.join(candidate_blocks.hint("merge"), "row_id").selectExpr(
        "least(block, other) AS left_block",
        "greatest(block, other) AS right_block",
        "block",
        "row_id",
        "size",
        "copies",
        "columns",
    )


def _find_tile_links(least: Fraction, tile: pa.Table) -> pa.Table:
    """Return the linked document count and component ``root`` of each linked row within a tile."""
    tile = tile.sort_by("row_id").combine_chunks()
    ids, size, copies, block = (
        tile[c].to_numpy() for c in ("row_id", "size", "copies", "block")
    )
    left_block = tile["left_block"][0].as_py()
    right_block = tile["right_block"][0].as_py()
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)
    columns = tile["columns"].chunk(0)
    overlap = overlap_counts(columns.take(left), columns.take(right))
    union = size[left, None] + size[right] - overlap
    is_link = overlap * least.denominator >= union * least.numerator
    src, dst = np.nonzero(np.triu(is_link, 1) if left_block == right_block else is_link)
    src, dst = left[src], right[dst]
    link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    roots = ids[find_component_roots(src, dst, len(ids))]
    has_links = link_counts > 0
    return pa.table(
        {
            "row_id": ids[has_links],
            "root": roots[has_links],
            "links": link_counts[has_links].astype(np.int64),
        }
    )
