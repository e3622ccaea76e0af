"""A text quality classifier: a small calibrated network on pooled random-indexing word vectors."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from civitally.llm.batches import make_text_udf
from civitally.llm.network import Network, fit_network
from civitally.llm.samples import labelled_sample
from civitally.llm.word_vectors import (
    learn_word_vectors,
    pool_word_vectors,
    pooled_width,
)

MAX_EXAMPLES = 30_000


class QualityModel(NamedTuple):
    """Word vectors and the classifier network. Takes 8 MB regardless of corpus size."""

    vectors: np.ndarray
    network: Network


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train word vectors on all texts, and the network on at most ``max_examples`` labelled ones.

    ``labels`` has a ``doc_id`` and a ``label``, 1 for good and 0 for bad; rows with a null are
    ignored. The examples are collected to the driver as pooled features only. If no documents are
    labelled, the model scores every text 0.5.
    """
    vectors = learn_word_vectors(docs)
    pool_udf = make_text_udf(partial(_pool_features, vectors), "array<double>")
    examples = (
        labelled_sample(docs, labels, max_examples)
        .select(
            xxhash64("doc_id").alias("turn"),
            "label",
            pool_udf("text").alias("features"),
        )
        .groupBy("turn", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("turn")
    )
    flat_features = examples["features"].combine_chunks().flatten().to_numpy()
    feature_matrix = flat_features.reshape(-1, pooled_width(vectors))
    return QualityModel(
        vectors, fit_network(feature_matrix, examples["label"].to_numpy())
    )


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Return the probability that the full text is of good quality, rounded to six decimals.

    The score depends only on the text. Null, empty and blank texts are scored as all-zero features.
    """
    return make_text_udf(partial(_predict_scores, model), "double")(text)


def _pool_features(vectors: np.ndarray, texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        pool_word_vectors(vectors, texts).ravel(), pooled_width(vectors)
    )


def _predict_scores(model: QualityModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        model.network.probabilities(pool_word_vectors(model.vectors, texts)).round(6)
    )
