"""Test the corpus pipeline stages on documents with known data quality issues."""

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from civitally.llm import corpus
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import documents, prose, write_corpus

CLEAN = f"{prose(1, 60)}\n\n{prose(2, 60)}"
PASSAGE = prose(3, 55)
ITEM = prose(4, 16)

# Maps each input text to its expected cleaned text, or None if the document is dropped.
TEXTS = {
    CLEAN: CLEAN,
    None: None,
    "12 + 7": None,
    f"{CLEAN.upper()} again": None,
    f"{prose(5, 70)} {PASSAGE}": f"{prose(5, 70)} {PASSAGE}",
    f"{prose(6, 70)}\n{PASSAGE} end": f"{prose(6, 70)}\nend",
    PASSAGE: None,
    f"{prose(7, 70)} {ITEM}": None,
    "short": "short",
}


def test_pipeline_removes_only_invalid_duplicate_and_contaminated_text(spark, tmp_path):
    rows = [(n, text, "xx") for n, text in enumerate(TEXTS)]
    folder = write_corpus(tmp_path, {"documents": rows, "benchmark": [(0, ITEM)]})
    encode = SentencePieceProcessor(
        model_file=corpus.tokenizer_file(corpus.PIECE_MODEL)
    ).encode
    expected = {n: encode(text) for n, text in enumerate(TEXTS.values()) if text}
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder)) == [
        (n, len(ids), ids) for n, ids in expected.items()
    ]


def test_stages_preserve_schema_and_handle_edge_case_rows(spark, tmp_path):
    folder = write_corpus(tmp_path, {"benchmark": [(0, ITEM)]})
    rows = [
        (1, CLEAN),
        (1, CLEAN),
        (None, CLEAN),
        (2, f"{prose(1, 30)} é {prose(8, 2)}"),
    ]
    docs = documents(spark, rows).selectExpr(
        "string(NULL) AS lang", "*", "-1L AS n_chars"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = stage(spark, docs, folder).checkpoint()
        assert output_df.dtypes == docs.dtypes
        docs = output_df
    expected_lengths = [(1, -1), (2, len(prose(8, 2)) + 2), (None, -1)]
    assert collect_sorted_rows(docs, "doc_id", "n_chars", "spans") == [
        (*row, "other") for row in expected_lengths
    ]


def test_passage_deduplication_uses_one_python_worker_per_task(spark):
    docs = documents(spark, [(1, PASSAGE), (2, PASSAGE), (3, f"{PASSAGE} end")])
    deduplicated_df = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert (
        deduplicated_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, PASSAGE),
        (3, "end"),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
