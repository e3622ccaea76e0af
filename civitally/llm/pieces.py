"""Distributed SentencePiece encoding and decoding, producing the same ids as the library.

Texts are split into words at boundaries no piece can span, and each distinct word in the corpus is
encoded once (see ``lattice``). The most frequent words are then broadcast, up to a fixed size in
bytes. Only occurrences of the remaining words are joined, so the join has no hot keys.
"""

from __future__ import annotations

import io
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    collect_set,
    flatten,
    floor,
    lit,
    log2,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from civitally.llm.batches import map_chunks, make_text_udf
from civitally.llm.lattice import best_paths
from civitally.llm.piece_model import PieceModel, load_model
from civitally.llm.words import Words, lengths_to_offsets
from civitally.llm.workspace import keep, release_shuffles, workspace

BROADCAST_BYTES = 16 << 20
MAX_LATTICE_WORD_LENGTH = 64

# Each word expands to about 20 lattice edges, so size tasks by word count rather than input bytes.
_WORDS_PER_TASK = 20_000

# Sentinel that terminates each word's ids in a text's flattened list of rare words.
_WORD_END = -1


def encode_pieces(
    docs: DataFrame, model_path: str, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Encode each full ``text`` into an ``ids`` column, replacing any column of that name.

    ``model_path`` is a unigram or BPE model without user-defined symbols. No BOS or EOS id is
    added. Empty text yields an empty array, and null text yields null. All rows and columns are
    preserved, including rows with a null or duplicate ``doc_id``. The lattice search is slow on
    words longer than ``MAX_LATTICE_WORD_LENGTH`` characters, so the SentencePiece library encodes
    those directly, with the same result.
    """
    spark, (model, pieces) = docs.sparkSession, load_model(model_path)
    text = col("text").cast("string")
    join_key = struct(
        xxhash64("doc_id").alias("of_id"), xxhash64(text).alias("of_text")
    )
    texts = docs.select(
        join_key["of_id"].alias("of_id"), join_key["of_text"].alias("of_text"), text
    )
    with workspace(spark, "pieces") as store:
        partial_counts = map_chunks(
            docs.select(text), partial(_count_words, model), "word string, uses bigint"
        )
        word_counts = store(
            partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
        )
        n_partitions = max(
            spark.sparkContext.defaultParallelism,
            word_counts.count() // _WORDS_PER_TASK,
        )
        lexicon = store(
            best_paths(word_counts.repartition(n_partitions, "word"), model, pieces)
        )
        release_shuffles(spark)

        is_frequent = _is_frequent(lexicon, broadcast_bytes)
        frequent_words = (
            lexicon.filter(is_frequent).select("word", "ids").toArrow().sort_by("word")
        )
        known, known_ids = (
            _CompressedArray(column.combine_chunks())
            for column in frequent_words.columns
        )
        schema = "of_id bigint, of_text bigint, turn int, word string"
        rare_ids_by_doc = (
            map_chunks(texts, partial(_extract_rare_words, model, known), schema)
            .join(lexicon.filter(~is_frequent).hint("merge"), "word")
            .withColumn("ids", array_append("ids", _WORD_END))
            .groupBy("of_id", "of_text")
            .agg(
                flatten(sort_array(collect_set(struct("turn", "ids"))).ids).alias(
                    "rare"
                )
            )
        )
        rare_ids = keep(rare_ids_by_doc, "rare_words").select(struct("*").alias("ids"))
    release_shuffles(spark)
    join_condition = (join_key["of_id"] == col("ids.of_id")) & (
        join_key["of_text"] == col("ids.of_text")
    )
    assemble_udf = make_text_udf(
        partial(_assemble_token_ids, model, known, known_ids), "array<int>"
    )
    joined = docs.drop("ids").join(rare_ids.hint("merge"), join_condition, "left")
    return joined.withColumn("ids", assemble_udf(text, "ids.rare"))


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of token ids to text. A null array decodes to null.

    Control ids produce no output, each invalid UTF-8 byte becomes U+FFFD, and out-of-range ids are
    treated as unknown. This reverses encoding except for the model's normalisation, which at a
    minimum converts the whitespace marker U+2581 to a space.
    """
    model, _ = load_model(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return model.texts(id_lists)

    return arrow_udf(decode, "string")(ids)


class _CompressedArray:
    """An Arrow array wrapper that is compressed when pickled for the executors."""

    def __init__(self, values: pa.Array) -> None:
        self.values = values

    def __getstate__(self) -> bytes:
        sink = io.BytesIO()
        pq.write_table(pa.table([self.values], ["values"]), sink, compression="zstd")
        return sink.getvalue()

    def __setstate__(self, state: bytes) -> None:
        table = pq.ParquetFile(pa.BufferReader(state)).read(use_threads=False)
        self.values = table["values"].combine_chunks()


def _is_frequent(lexicon: DataFrame, broadcast_bytes: int) -> Column:
    """Build a predicate for the most frequent words that together fit in ``broadcast_bytes``."""
    frequency_bucket = floor(8 * log2("uses"))
    size_bytes = F.sum(octet_length("word") + 4 * size("ids") + 8)
    total_bytes = 0
    for bucket, bucket_bytes in sorted(
        lexicon.groupBy(frequency_bucket).agg(size_bytes).collect(), reverse=True
    ):
        if (total_bytes := total_bytes + bucket_bytes) > broadcast_bytes:
            return frequency_bucket > bucket
    return lit(True)


def _is_long(words: Words) -> np.ndarray:
    return pc.utf8_length(words.vocabulary).to_numpy() > MAX_LATTICE_WORD_LENGTH


def _count_words(model: PieceModel, chunk: pa.RecordBatch) -> dict:
    words = model.words(chunk["text"])
    is_short = ~_is_long(words)
    return {
        "word": words.vocabulary.filter(is_short),
        "uses": np.bincount(words.codes)[is_short],
    }


def _look_up_words(
    words: Words, known: _CompressedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vocabulary entry's index in ``known`` (or -1) and the positions of rare words."""
    vocab_indices = pc.index_in(known.values, words.vocabulary).fill_null(-1).to_numpy()
    known_indices = np.full(len(words.vocabulary), -1)
    known_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
        vocab_indices >= 0
    )
    return known_indices, np.flatnonzero(
        ((known_indices < 0) & ~_is_long(words))[words.codes]
    )


def _extract_rare_words(
    model: PieceModel, known: _CompressedArray, chunk: pa.RecordBatch
) -> dict:
    words = model.words(chunk["text"])
    _, rare_positions = _look_up_words(words, known)
    row_indices = np.searchsorted(words.bounds, rare_positions, "right") - 1
    return {
        "of_id": chunk["of_id"].take(row_indices),
        "of_text": chunk["of_text"].take(row_indices),
        "turn": rare_positions - words.bounds[row_indices],
        "word": words.vocabulary.take(words.codes[rare_positions]),
    }


def _assemble_token_ids(
    model: PieceModel,
    known: _CompressedArray,
    known_ids: _CompressedArray,
    texts: pa.Array,
    rare_ids: pa.Array,
) -> pa.Array:
    """Assemble each text's token ids from the broadcast lookup and its joined rare-word ids."""
    words = model.words(texts)
    lookup_indices, rare_positions = _look_up_words(words, known)
    long_indices = np.flatnonzero(_is_long(words))
    long_ids = []
    if len(long_indices):
        processor = SentencePieceProcessor(model_proto=model.bare_definition)
        long_ids = processor.encode(
            words.vocabulary.take(long_indices).to_pylist(), num_threads=1
        )
    flat_ids = rare_ids.flatten().to_numpy()
    list_type = pa.list_(pa.int32())
    lengths = np.diff(np.flatnonzero(flat_ids == _WORD_END), prepend=-1) - 1
    rare_word_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), flat_ids[flat_ids != _WORD_END]
    )
    lookup = pa.concat_arrays(
        [known_ids.values.cast(list_type), pa.array(long_ids, list_type), rare_word_ids]
    )
    lookup_indices[long_indices] = len(known.values) + np.arange(len(long_indices))
    word_indices = lookup_indices[words.codes]
    word_indices[rare_positions] = np.arange(
        len(lookup) - len(rare_word_ids), len(lookup)
    )
    encoded_words = lookup.take(word_indices)
    ids = encoded_words.flatten().to_numpy()
    offsets = encoded_words.offsets.to_numpy()[words.bounds]
    if model.first_byte_id is None:
        # Collapse consecutive unknown characters into a single unknown piece.
        keep_mask = (ids != model.unknown_id) | (np.diff(ids, prepend=-1) != 0)
        keep_mask[offsets[offsets < len(ids)]] = True
        ids = ids[keep_mask]
        offsets = lengths_to_offsets(keep_mask)[offsets]
    return pa.ListArray.from_arrays(offsets, ids, mask=texts.is_null())
