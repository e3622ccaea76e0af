"""Deterministic, size-limited samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from civitally.llm.batches import select_keyed_texts


def labelled_sample(docs: DataFrame, labels: DataFrame, max_examples: int) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, with ``doc_id``, ``text`` and ``label``.

    ``labels`` has a ``doc_id`` and a ``label``. Labels other than 0 and 1 are ignored, and a
    document with both counts as 1. The sampled ids are broadcast to avoid shuffling the text.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return select_keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
