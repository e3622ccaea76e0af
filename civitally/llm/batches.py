"""Running NumPy and Arrow code on a column of texts, a bounded amount of text at a time."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from civitally.session import limit_batches

# Working arrays take some fifty times the size of their text.
CHUNK_BYTES = 2 << 20


def select_keyed_texts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The key and text of the rows that have a key, and no other column."""
    return docs.select(col(key).cast("bigint"), col("text").cast("string")).dropna(
        subset=key
    )


def _chunk_ranges(texts: pa.Array) -> Iterable[tuple[int, int]]:
    """Ranges of rows with about equally much text, near ``CHUNK_BYTES``. No text is split."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    if not len(ends):
        return []
    marks = np.linspace(0, ends[-1], max(1, round(ends[-1] / CHUNK_BYTES)) + 1)
    return itertools.pairwise(
        sorted(set(np.searchsorted(ends, marks, "right").tolist()))
    )


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into chunks by the size of their column ``text``."""
    for batch in batches:
        for start, end in _chunk_ranges(batch["text"]):
            yield batch[start:end]


def _release_memory() -> None:
    """Give back what Arrow and NumPy have freed, which an idle worker would otherwise keep."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_chunks(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """The rows that ``function`` makes of each chunk, as a mapping from column names to arrays."""
    limit_batches(rows.sparkSession)
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pa.RecordBatch.from_pydict(function(chunk), layout)
        _release_memory()

    return rows.mapInArrow(run, schema)


def map_groups(
    groups: GroupedData,
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """The tables that ``function``, which may be a partial, makes of groups of bounded size."""

    def run(group: pa.Table) -> pa.Table:
        return function(group)

    return groups.applyInArrow(run, schema)


def make_text_udf(
    function: Callable[..., pa.Array], returns: str
) -> Callable[..., Column]:
    """A column function that applies ``function`` to chunks of its columns, texts first."""
    kind = DataType.fromDDL(returns)
    layout = to_arrow_type(kind)

    def run(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(column[start:end] for column in columns)).cast(layout)
            for start, end in _chunk_ranges(columns[0])
        ]
        return pa.concat_arrays(results) if results else pa.array([], layout)

    return arrow_udf(run, kind)


def struct_of(**fields: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Arrays of one length as an array of structs."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
