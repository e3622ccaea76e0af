"""Read and write token ids as flat binary files that a training job can memory-map.

The output is range-partitioned by ``doc_id``. Each part consists of three little-endian files:

- ``<name>.ids``: the concatenated token ids of its documents, as unsigned 16-bit integers if the
  vocabulary fits and 32-bit otherwise;
- ``<name>.offsets``: each document's start offset, plus the final end offset (unsigned 64-bit);
- ``<name>.docs``: the document ids (signed 64-bit).

The Parquet table ``manifest`` lists the parts. Its ``base`` is the prefix sum of their sizes, so
``base + offset`` is a global position in the corpus. Each task attempt writes to a unique file
name and the manifest is written last, so files from failed attempts are never read.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from civitally.llm.batches import CHUNK_BYTES, chunks, select_keyed_texts
from civitally.llm.id_ranges import compute_range_bounds, range_number
from civitally.llm.text_encoder import TextEncoder
from civitally.llm.words import lengths_to_offsets
from civitally.operators.ordered import running_total
from civitally.session import limit_batches
from civitally.storage.folders import exists, make_folder, qualify_path
from civitally.storage.scratch import materialize

PART_TEXT_BYTES = 64 << 20

_MANIFEST_SCHEMA = "part int, name string, id_bytes int, n_docs bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_path: str,
    end_id: int,
    part_text_bytes: int = PART_TEXT_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ``doc_id`` order.

    Returns the manifest. ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are
    added. ``location`` must not already contain a manifest, and must be a shared mount or a store
    that PyArrow can open. Null or empty text is encoded as just ``end_id``. Rows with a duplicate
    ``doc_id`` are all written, ordered by text; rows with a null id are dropped. Other columns are
    ignored, and empty input produces an empty manifest.
    """
    spark = limit_batches(docs.sparkSession)
    if exists(spark, f"{location}/manifest"):
        raise FileExistsError(f"{location} already holds token files")
    folder = qualify_path(spark, make_folder(spark, location))
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    docs = select_keyed_texts(docs)
    range_bounds = compute_range_bounds(docs, part_text_bytes)
    parts = materialize(
        docs.withColumn("part", range_number("doc_id", range_bounds))
        .repartitionById(max(len(range_bounds), 1), "part")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_write_part, folder, definition, end_id), _MANIFEST_SCHEMA)
    )
    parts_with_totals = running_total(parts, [], "part", col("n_tokens"))
    manifest = parts_with_totals.selectExpr(
        *parts.columns, "running_total - n_tokens AS base"
    )
    manifest.repartition(1).write.parquet(f"{location}/manifest")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read the token file manifest, which has one row per part."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, base bigint").parquet(
        f"{location}/manifest"
    )


def read_token_files(
    spark: SparkSession, location: str, packed: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, location)
    ids_type = "binary" if packed else "array<int>"
    return manifest.repartitionById(max(manifest.count(), 1), "part").mapInArrow(
        partial(_read_parts, qualify_path(spark, location), packed),
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _file_system(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _write_part(
    folder: str, definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream one partition's sorted documents to its part files and yield its manifest row."""
    chunk_iter = chunks(batches)
    if (first_chunk := next(chunk_iter, None)) is None:
        return
    part = first_chunk["part"][0].as_py()
    encoder = TextEncoder(definition, end_id)
    name = f"part-{part:06}-{uuid.uuid4().hex[:12]}"
    filesystem, path = _file_system(folder)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}/{name}.ids") as ids_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.docs") as docs_file,
    ):
        offsets_file.write(bytes(8))
        for chunk in itertools.chain([first_chunk], chunk_iter):
            encoded = list(
                map(encoder, chunk["text"].fill_null("").cast(pa.binary()).to_pylist())
            )
            ends = (
                n_tokens
                + lengths_to_offsets(list(map(len, encoded)))[1:] // encoder.id_bytes
            )
            ids_file.write(b"".join(encoded))
            offsets_file.write(ends.astype("<u8").tobytes())
            docs_file.write(chunk["doc_id"].to_numpy().astype("<i8").tobytes())
            n_docs, n_tokens = n_docs + len(chunk), int(ends[-1])
    yield pa.record_batch(
        {
            "part": np.int32([part]),
            "name": [name],
            "id_bytes": np.int32([encoder.id_bytes]),
            "n_docs": [n_docs],
            "n_tokens": [n_tokens],
        }
    )


def _read_parts(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _file_system(folder)

    def read_array(filename: str, dtype: str) -> np.ndarray:
        """Read a file as an array, memory-mapping it if mounted and downloading it if remote."""
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            return np.frombuffer(file.read_buffer(), dtype)

    for part in (part for batch in batches for part in batch.to_pylist()):
        name = part["name"]
        ids = read_array(f"{name}.ids", f"<u{part['id_bytes']}")
        offsets = read_array(f"{name}.offsets", "<i8")
        doc_ids = read_array(f"{name}.docs", "<i8")
        sizes = len(ids), len(offsets) - 1, len(doc_ids)
        if sizes != (part["n_tokens"], part["n_docs"], part["n_docs"]):
            raise ValueError(
                f"The files of {name} do not have the sizes that the manifest gives"
            )
        split_points = np.searchsorted(
            offsets, [*range(0, len(ids), CHUNK_BYTES // 4), len(ids)]
        )
        for start, end in itertools.pairwise(np.unique(split_points).tolist()):
            bounds = offsets[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": part["base"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": _id_column(
                        ids[bounds[0] : bounds[-1]], bounds - bounds[0], packed
                    ),
                }
            )


def _id_column(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    if not packed:
        return pa.ListArray.from_arrays(bounds, ids.astype(np.int32))
    buffers = [
        None,
        pa.py_buffer((4 * bounds).astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
