"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from civitally.llm.corpus import TABLE_SCHEMAS
from civitally.llm.words import WORD_PATTERN
from tests.sample_data import make_arrow_table, make_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "x",
        "12 + 7 = 19",
        "\x00",
        "a\x1cb\x85c\xa0d\u3000e",
    ),
    *(
        "Éa İß ǅ ΣΑΣ",
        "cafe\u0301 \u0301 😀 漢字かな",
        "<|endoftext|> <s> it's ▁",
        "  a  b\r\n",
    ),
]

# Names of the operators' output and intermediate columns.
_CONFLICTING_COLUMN_NAMES = """
    anchor block count digest group id ids label length n_tokens n_words part position row score
    shard size slot spans start turn word words
""".split()


def words_of(text: str | None) -> list[str]:
    """Split text into words using ``WORD_PATTERN``."""
    return re.findall(WORD_PATTERN, text or "")


def prose(seed: int, count: int, letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    """Generate a string of ``count`` random words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(count)
    )


def documents(spark: SparkSession, rows: Iterable[str | None | tuple]) -> DataFrame:
    """Build documents with extra columns to expose name collisions; ids default to the row index."""
    rows_with_ids = [
        row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
    ]
    docs = make_df(spark, rows_with_ids, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns({name: lit("other") for name in _CONFLICTING_COLUMN_NAMES})


def write_corpus(
    folder: Path, tables: Mapping[str, list], base_corpus: str | None = None
) -> str:
    """Write a corpus folder with the given rows, preceded by those of ``base_corpus`` if set."""
    for name, schema in TABLE_SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        if base_corpus:
            base_table = pq.read_table(Path(base_corpus, f"{name}.parquet"))
            table = pa.concat_tables([base_table.cast(table.schema), table])
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
