"""Compare token files with the reference tokenizer's output on full texts."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from civitally.llm.corpus import WORD_TOKENIZER, tokenizer_file
from civitally.llm.text_encoder import TextEncoder
from civitally.llm.token_files import read_token_files, write_token_files
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


@pytest.mark.parametrize(
    ("name", "end_id", "id_bytes"),
    [(WORD_TOKENIZER, 2, 2), ("byte_bpe_50k.json", 70_000, 4)],
)
def test_token_files_contain_all_token_ids_in_order(
    spark, tmp_path, name, end_id, id_bytes
):
    texts = [*EDGE_CASE_TEXTS, *(prose(n, 40) for n in range(60)), prose(0, 30_000)]
    rows = [((n - 30) * 10**17, text) for n, text in enumerate(texts)]
    rows.insert(20, rows[20])
    docs = documents(spark, [*reversed(rows), (None, "no id")])
    path = tokenizer_file(name)
    manifest = write_token_files(
        docs, str(tmp_path), path, end_id, part_text_bytes=2000
    )

    encode = Tokenizer.from_file(path).encode
    ids_per_doc = [
        [*encode(text or "", add_special_tokens=False).ids, end_id] for _, text in rows
    ]
    starts = list(itertools.accumulate(map(len, ids_per_doc), initial=0))
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, ids_per_doc)
    ]
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected

    parts = sorted(manifest.collect())
    ids_per_part = [
        np.memmap(tmp_path / f"{part.name}.ids", f"<u{id_bytes}", "r") for part in parts
    ]
    assert len(parts) > 2 and np.concatenate(ids_per_part).tolist() == sum(
        ids_per_doc, []
    )
    ends = [
        part.base + np.memmap(tmp_path / f"{part.name}.offsets", "<u8")[1:]
        for part in parts
    ]
    assert np.concatenate(ends).tolist() == starts[1:]


def test_reads_only_complete_files_listed_in_manifest(spark, tmp_path):
    docs = documents(spark, ["a b"])
    path = tokenizer_file(WORD_TOKENIZER)
    (tmp_path / "part-000000-lost.ids").write_bytes(b"of a lost attempt")
    part = write_token_files(docs, str(tmp_path), path, 2).first()
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path)), "n_tokens") == [
        (3,)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), path, 2)
    (tmp_path / f"{part.name}.ids").write_bytes(b"ab")
    with pytest.raises(Exception, match="do not have the sizes"):
        read_token_files(spark, str(tmp_path)).collect()


def test_encoder_fast_paths_match_tokenizer():
    tokenizer = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER))
    encoder = TextEncoder(tokenizer.to_str(), 2)

    @settings(max_examples=1000, database=None, deadline=None)
    @given(
        st.text("asTÉßÿ.,!' \n\u0301\xa0") | st.text(st.characters(max_codepoint=0x400))
    )
    def assert_ids_match(text):
        expected = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        assert np.frombuffer(encoder(text.encode()), "<u2").tolist() == expected

    assert_ids_match()
