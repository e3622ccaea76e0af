"""From raw documents to the token ids of a training corpus, in five stages.

Each stage takes a session, the previous stage's output and the corpus folder. All stages but the
last preserve their input columns, and empty input produces empty output. Rows with a null
``doc_id`` cannot be ranked against other rows or identified in a match, so only the first and last
stages act on them.

    spark-submit corpus_pipeline.py /data/corpus /data/training_ids
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from civitally.llm import corpus
from civitally.llm.decontamination import drop_contaminated
from civitally.llm.jaccard import drop_near_duplicates
from civitally.llm.language import fit_language_model, identify_language
from civitally.llm.pieces import encode_pieces
from civitally.llm.substrings import remove_repeats
from civitally.session import build_session
from civitally.storage.scratch import create_scratch_folder, spread

# In a bilingual document, one language always accounts for more than this share of the words.
MIN_LANGUAGE_SHARE = 0.4


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no dominant language.

    The language model is fitted on the documents' own ``lang`` labels. Without any labels,
    languages cannot be distinguished, so every document containing a letter is kept.
    """
    docs = spread(docs, "doc_id")
    prediction = identify_language("text", fit_language_model(docs))
    return docs.filter(prediction.score >= MIN_LANGUAGE_SHARE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(spread(docs, "doc_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeats of 20-word spans and drop documents left with no words as a result."""
    # Pack the other columns into a struct to avoid name collisions with the operator's columns.
    passthrough = struct("*").withField("text", lit("")).alias("row")
    deduplicated = remove_repeats(
        spread(docs, "doc_id").select("doc_id", "text", passthrough)
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    remaining_docs = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return remaining_docs.select(row.alias("row")).select("row.*")


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, verbatim or with different parameters."""
    return drop_contaminated(
        spread(docs, "doc_id"), corpus.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and SentencePiece ``ids``; ``ids`` is null for null text."""
    encoded = encode_pieces(
        spread(docs, "doc_id"), corpus.tokenizer_file(corpus.PIECE_MODEL)
    )
    return encoded.selectExpr(
        "doc_id", "bigint(zeroifnull(array_size(ids))) AS n_tokens", "ids"
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared folder, so losing an executor
    recomputes at most part of one stage. A checkpoint is deleted once the next one is complete.
    """
    docs = corpus.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder.location}/rows")
        docs = spark.read.schema(result.schema).parquet(f"{folder.location}/rows")
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
