"""Queries that apply each text operator to a full corpus, given a session and a data directory.

Where a query has an exact result, the ``<NAME>_SQL`` constant next to it holds the equivalent
DuckDB query, and the tests compare the two. Classifiers flag documents whose labels were excluded
from training as ``held_out``, so that accuracy can be measured on the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
    zeroifnull,
)

from civitally.llm import corpus
from civitally.llm.decontamination import flag_contamination
from civitally.llm.jaccard import jaccard_join
from civitally.llm.language import fit_language_model, identify_language
from civitally.llm.pieces import decode_pieces, encode_pieces
from civitally.llm.quality import fit_quality_model, quality_score
from civitally.llm.sharding import shard_documents
from civitally.llm.substrings import remove_repeats
from civitally.llm.token_files import read_token_files, write_token_files
from civitally.llm.toxicity import fit_toxicity_model, toxicity
from civitally.storage.scratch import create_scratch_folder


def _training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = corpus.read_table(spark, data_dir, "labels")
    return labels.filter(~held_out).select("doc_id", col(name).alias("label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and classify it at a probability threshold of 0.7."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.in_fold(4, 2)
    model = fit_quality_model(
        docs, _training_labels(spark, data_dir, "quality", held_out)
    )
    score = quality_score("text", model)
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.7).cast("int").alias("predicted"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeats(corpus.read_documents(spark, data_dir), window=20)
    normalised_text = regexp_replace(
        coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = sha2(trim(normalised_text), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS content
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
), repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS content
    FROM places
    ANTI JOIN (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(content, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.9 on three-word shingles."""
    return jaccard_join(
        corpus.read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(words) - 1, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), entries AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM entries a JOIN entries b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM texts
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document holds a benchmark passage, word for word or with other parameters."""
    benchmark = corpus.read_table(spark, data_dir, "benchmark")
    return flag_contamination(corpus.read_documents(spark, data_dir), benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main language, its share of the words, and the segment count."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.in_fold(4, 2)
    prediction = identify_language("text", fit_language_model(docs.filter(~held_out)))
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction.lang.alias("lang_pred"),
        prediction.score.alias("score"),
        size(prediction.segments).alias("n_segments"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a lexicon learned from the labels, and classify at a threshold of 0.5."""
    docs = corpus.read_documents(spark, data_dir)
    held_out = corpus.in_fold(5, 0)
    model = fit_toxicity_model(
        docs, _training_labels(spark, data_dir, "toxic", held_out)
    )
    score = toxicity("text", model).score
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, co-locating identical texts."""
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = corpus.read_documents(spark, data_dir).withColumn("text_crc32", checksum)
    return shard_documents(docs, shards=40, carry=["text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write binary token files and read back each document's offset, token count and checksum."""
    location = create_scratch_folder(spark, "tokens").location
    tokenizer_path = corpus.tokenizer_file(corpus.WORD_TOKENIZER, tokenizer_dir)
    docs = corpus.read_table(spark, data_dir, "documents")
    write_token_files(docs, location, tokenizer_path, end_id=2)
    stored_tokens = read_token_files(spark, location, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and report whether the ids round-trip to its text."""
    model_path = corpus.tokenizer_file(corpus.PIECE_MODEL, tokenizer_dir)
    return encode_pieces(corpus.read_documents(spark, data_dir), model_path).select(
        "doc_id",
        zeroifnull(array_size("ids")).cast("bigint").alias("n_tokens"),
        "ids",
        decode_pieces("ids", model_path).eqNullSafe(col("text")).alias("round_trip"),
    )
