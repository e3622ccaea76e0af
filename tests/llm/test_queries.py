"""Test the queries on the provided corpus with added edge-case rows, and on empty tables."""

import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from civitally.llm import corpus, queries
from tests.comparison import assert_matches_sql, run_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus
from tests.plans import assert_scalable, guarded_plans

QUERIES = [
    *(queries.quality_scores, queries.repeated_passages, queries.similar_documents),
    *(queries.benchmark_leaks, queries.document_languages, queries.toxicity_scores),
    *(queries.balanced_shards, queries.stored_token_ids, queries.sentence_pieces),
]


@pytest.fixture(scope="module")
def folder(spark, data, tmp_path_factory):
    edge_case_rows = [(-1 - n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)]
    with guarded_plans(spark):
        yield write_corpus(
            tmp_path_factory.mktemp("corpus"), {"documents": edge_case_rows}, data
        )


def join_with_inputs(result_df, folder):
    """Join a result with the documents and labels, asserting that it has one row per document."""
    assert_scalable(result_df)
    docs, labels = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )
    pdf = result_df.toPandas().merge(docs, on="doc_id", validate="one_to_one")
    assert len(pdf) == len(docs)
    return pdf.merge(labels, "left", "doc_id").sort_values("doc_id")


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, {})).collect() == []


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.similar_documents]
)
def test_exact_queries_match_reference_sql(spark, folder, query):
    sql = getattr(queries, f"{query.__name__.upper()}_SQL")
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold"),
    [
        (queries.quality_scores, "quality", 4, 2),
        (queries.toxicity_scores, "toxic", 5, 0),
    ],
)
def test_scores_are_accurate_on_held_out_documents_without_label_leakage(
    spark, folder, tmp_path, query, label, folds, fold
):
    pdf = join_with_inputs(query(spark, folder), folder)
    assert pdf.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % folds == fold for n in pdf.doc_id
    ]
    assert pdf.score.between(0, 1).all()
    held_out_pdf = pdf[pdf.held_out].dropna(subset=label)
    assert (held_out_pdf.predicted == held_out_pdf[label]).groupby(
        held_out_pdf[label]
    ).mean().min() >= 0.9

    labels = pd.read_parquet(f"{write_corpus(tmp_path, {}, folder)}/labels.parquet")
    labels.loc[labels.doc_id.isin(held_out_pdf.doc_id), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    rescored_pdf = join_with_inputs(query(spark, str(tmp_path)), folder)
    assert rescored_pdf.score.tolist() == pdf.score.tolist()


def test_language_predictions_are_accurate_on_held_out_documents(spark, folder):
    pdf = join_with_inputs(queries.document_languages(spark, folder), folder)
    held_out_pdf = pdf[pdf.held_out].dropna(subset="lang")
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.98
    assert set(pdf.lang_pred[pdf.text.isna()]) == {"und"}


def test_flags_exactly_the_documents_containing_benchmark_items(spark, folder):
    pdf = join_with_inputs(queries.benchmark_leaks(spark, folder), folder)
    contaminated_sql = r"""SELECT doc_id FROM documents d, benchmark b WHERE contains(
        regexp_replace(lower(d.text), '\PL+', '', 'g'),
        regexp_replace(lower(b.text), '\PL+', '', 'g'))"""
    assert (
        set(pdf.doc_id[pdf.contaminated])
        == {n for (n,) in run_sql(contaminated_sql, folder)}
        != set()
    )


def test_shards_are_balanced_by_byte_size(spark, folder):
    pdf = join_with_inputs(queries.balanced_shards(spark, folder), folder)
    sizes = pdf.groupby("shard")["size"].sum()
    assert sizes.index.tolist() == list(range(40))
    assert sizes.max() <= 1.05 * sizes.mean()
    assert pdf.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in pdf.text.fillna("")
    ]


def test_stored_token_ids_match_tokenizer(spark, folder):
    pdf = join_with_inputs(queries.stored_token_ids(spark, folder), folder)
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file(corpus.WORD_TOKENIZER))
    encoded = tokenizer.encode_batch(
        pdf.text.fillna("").tolist(), add_special_tokens=False
    )
    assert pdf.ids_crc32.tolist() == [
        zlib.crc32(np.array([*e.ids, 2], "<u4")) for e in encoded
    ]
    assert (pdf.start == pdf.n_tokens.cumsum() - pdf.n_tokens).all()


def test_piece_ids_match_sentencepiece_and_round_trip(spark, folder):
    pdf = join_with_inputs(queries.sentence_pieces(spark, folder), folder).dropna(
        subset="text"
    )
    processor = SentencePieceProcessor(
        model_file=corpus.tokenizer_file(corpus.PIECE_MODEL)
    )
    assert list(map(list, pdf.ids)) == processor.encode(pdf.text.tolist())
    assert (pdf.round_trip != pdf.text.str.contains("▁")).all()
