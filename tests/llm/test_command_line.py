"""Tests for the text operators' command-line interface."""

import pytest

from civitally.llm.__main__ import main
from civitally.llm.corpus import WORD_TOKENIZER, tokenizer_file
from civitally.llm.token_files import read_token_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import write_corpus


@pytest.fixture
def folders(spark, tmp_path):
    return write_corpus(tmp_path, {"documents": [(1, "a b"), (2, None)]}), str(
        tmp_path / "result"
    )


@pytest.mark.parametrize(
    "job", [["leaks"], ["fingerprints"], ["shards", "--shards", "2"]]
)
def test_job_writes_one_row_per_document(spark, folders, job):
    main([*job, *folders])
    assert collect_sorted_rows(spark.read.parquet(folders[1]), "doc_id") == [(1,), (2,)]


def test_token_files_append_end_id_to_each_document(spark, folders):
    main(
        [
            "token-files",
            *folders,
            "--tokenizer",
            tokenizer_file(WORD_TOKENIZER),
            "--end-id",
            "7",
        ]
    )
    assert collect_sorted_rows(
        read_token_files(spark, folders[1]), "element_at(ids, -1)"
    ) == [(7,), (7,)]
