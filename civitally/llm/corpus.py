"""Readers for a corpus directory's Parquet tables: ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from civitally.session import limit_batches
from civitally.storage.scratch import spread

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    reader = limit_batches(spark).read.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the input is a few small files."""
    return spread(read_table(spark, data_dir, "documents"), "doc_id")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a tokenizer file's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(tokenizer_dir, name)
