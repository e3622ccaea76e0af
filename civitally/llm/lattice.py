"""Subword tokenisation by Viterbi search over a lattice, implemented entirely in Spark SQL.

Each word's substrings, up to the maximum piece length, are joined to the piece table. The matches
are the lattice edges. They are grouped by word, sorted by end position and aggregated to find the
last edge of the best path to each position. The path is then backtracked from the end of the word.

For a unigram model, the best path has the highest total score. BPE scores are only merge ranks, so
maximising their sum would select different pieces than merging does. However, merging produces the
unique path in which no two adjacent pieces would have been merged across their boundary (Berglund
and van der Merwe, 2023). A BPE step therefore has zero cost if this holds and is invalid otherwise.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)

from civitally.llm.piece_model import PieceModel

# A unigram model scores an unknown character this much lower than its rarest piece.
_UNKNOWN_PENALTY = 10

# In both step expressions, ``last[i]`` is the last edge of the best path through the first
# ``i + 1`` characters. In the unigram step, its score is the cumulative path score.
_PATH_SCORE = "edge.score + coalesce(get(last, edge.start - 1).score, 0F)"
_UNIGRAM_STEP = f"""
    if(size(last) < edge.stop OR {_PATH_SCORE} > last[edge.stop - 1].score,
        concat(slice(last, 1, edge.stop - 1), array(named_struct(
            'stop', edge.stop, 'start', edge.start, 'id', edge.id, 'score', {_PATH_SCORE},
            'joins', edge.joins))),
        last)
"""

# A competing merge (``rival``) spans the boundary and is applied before the merges at its own ends;
# ties go to the leftmost merge. Exactly one edge into each position is valid, so the
# single-character edge, which sorts last, needs no check.
_BPE_MERGE_STEP = """
    if(size(last) < edge.stop AND (edge.start = 0 OR edge.start + 1 = edge.stop
            OR NOT exists(rivals, rival ->
                rival.start < edge.start AND (rival.stop > edge.start AND (rival.stop <= edge.stop
                AND rival.start >= last[edge.start - 1].start
                AND rival.score >= edge.joins[rival.stop - edge.start]
                AND rival.score
                    > last[edge.start - 1].joins[rival.start - last[edge.start - 1].start])))),
        concat(last, array(edge)),
        last)
"""

_BACKTRACK_PATH = """
    aggregate(reverse(last), slice(last, 1, 0), (path, edge) ->
        if(size(path) = 0 OR edge.stop = path[0].start, concat(array(edge), path), path))
"""


def best_paths(words: DataFrame, model: PieceModel, pieces: pa.Table) -> DataFrame:
    """Add the token ``ids`` of each distinct, non-empty ``word``. Cost is quadratic in word length.

    Out-of-vocabulary characters fall back to byte tokens, or to the unknown id if the model has no
    byte tokens. No shuffle is needed if the input is already partitioned by word.
    """
    max_piece_length = pc.max(pc.utf8_length(pieces["piece"])).as_py()
    unknown_score = pc.min(pieces["score"]).as_py() - _UNKNOWN_PENALTY
    score = coalesce("score", lit(unknown_score).cast("float")).alias("score")
    edge = struct("stop", "start", "id", score, "joins")
    lattices = (
        words.withColumn("start", expr("explode(sequence(0, length(word) - 1))"))
        .withColumn("rest", expr(f"substring(word, start + 1, {max_piece_length})"))
        .withColumn("stop", expr("explode(sequence(start + 1, start + length(rest)))"))
        .withColumn("piece", expr("substring(rest, 1, stop - start)"))
        .join(broadcast(words.sparkSession.createDataFrame(pieces)), "piece", "left")
        .filter("id IS NOT NULL OR stop = start + 1")
        .groupBy(*words.columns)
        .agg(sort_array(collect_list(edge)).alias("edges"))
    )
    step_sql = _BPE_MERGE_STEP if model.merges_pairs else _UNIGRAM_STEP
    path_sql = f"aggregate(edges, slice(edges, 1, 0), (last, edge) -> {step_sql}, last -> {_BACKTRACK_PATH})"
    edge_ids_sql = (
        f"if(edge.id IS NULL, {_unknown_char_ids_sql(model)}, array(edge.id))"
    )
    ids = expr(f"flatten(transform({path_sql}, edge -> {edge_ids_sql}))").alias("ids")
    # Wrap the filter in a generator so the optimiser cannot inline it into the aggregate's loop.
    competing_merges_sql = (
        "explode(array(filter(edges, edge -> edge.stop - edge.start > 1)))"
    )
    return lattices.withColumn("rivals", expr(competing_merges_sql)).select(
        *words.columns, ids
    )


def _unknown_char_ids_sql(model: PieceModel) -> str:
    """Build SQL for the token ids of the unknown character at ``edge``."""
    if model.first_byte_id is None:
        return f"array({model.unknown_id})"
    hex_bytes_sql = "regexp_extract_all(hex(substring(word, edge.stop, 1)), '..', 0)"
    return f"transform({hex_bytes_sql}, octet -> {model.first_byte_id} + int(conv(octet, 16, 10)))"
