"""Read and write a corpus as a directory of bit-packed token files, sorted by ascending `doc_id`.

Tasks write through Arrow filesystems, using unique file names for each attempt. The Parquet
`manifest` table is written last and lists only files from successful attempts, so orphaned files
from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.errors import MissingInputError, SettingError
from trendstar.llm.arrays import SLICE_BYTES, slice_by_size, slice_texts, to_binary
from trendstar.llm.bit_packing import TokenReader, TokenWriter, min_bit_width
from trendstar.llm.corpus import select_document_texts, store
from trendstar.llm.tokenizer import DocumentEncoder
from trendstar.operators.ranking import with_running_totals
from trendstar.storage import HadoopPath, frees_scratch, literal_path

IDS_PER_FILE = 2**27
MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
FULL_DOC_ID_RANGE = (-(2**63), 2**63 - 1)


@frees_scratch
def write_token_files(
    docs: DataFrame,
    encoder: DocumentEncoder,
    token_dir: str,
    file_ids: int = IDS_PER_FILE,
) -> None:
    """Tokenize documents and write them to files of up to roughly `file_ids` tokens each.

    `token_dir` must not already contain a manifest. Null or empty text encodes to just the
    end-of-document token. Documents are never truncated or split across files. Null and duplicate
    ids are handled as in `deduplicate_by_id`, so the sort order has no ties, and other columns are
    not read. Empty input gives an empty manifest.
    """
    spark = docs.sparkSession
    if HadoopPath(spark, f"{token_dir}/manifest").exists():
        raise SettingError(f"{token_dir} holds token files already")
    output_path = HadoopPath(spark, token_dir)
    output_path.make_folder()
    write_partition = partial(
        _write_batches, uri=output_path.arrow_uri, encoder=encoder, file_ids=file_ids
    )
    sorted_df = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    files_df = store(sorted_df.mapInArrow(write_partition, MANIFEST_SCHEMA))
    start_offset = F.expr("bigint(running_n_tokens - n_tokens) AS start")
    manifest_df = with_running_totals(files_df, ["first_doc_id"], ["n_tokens"])
    manifest_df.select(*files_df.columns, start_offset).write.parquet(
        f"{token_dir}/manifest"
    )


def read_token_files(
    spark: SparkSession, token_dir: str, between: tuple[int, int] = FULL_DOC_ID_RANGE
) -> DataFrame:
    """Read each stored `doc_id` with its global token offset (`start`), `n_tokens` and `ids`.

    `between` is an inclusive `doc_id` range. Token data outside that range is not read.
    """
    if not HadoopPath(spark, f"{token_dir}/manifest").exists():
        raise MissingInputError(f"{token_dir} holds no finished token files")
    files_df = spark.read.parquet(literal_path(f"{token_dir}/manifest"))
    files_df = files_df.filter(
        (files_df.last_doc_id >= between[0]) & (files_df.first_doc_id <= between[1])
    )
    read_partition = partial(
        _read_batches, uri=HadoopPath(spark, token_dir).arrow_uri, between=between
    )
    return files_df.repartitionByRange(max(files_df.count(), 1), "start").mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_batches(
    batches: Iterator[pa.RecordBatch], uri: str, encoder: DocumentEncoder, file_ids: int
) -> Iterator[pa.RecordBatch]:
    file_system, token_dir = FileSystem.from_uri(uri)
    encoded_chunks = (
        (batch["doc_id"][rows].to_numpy(), *encoder.encode(batch["text"][rows]))
        for batch in batches
        for rows in slice_texts(batch["text"])
    )
    chunk = next(encoded_chunks, None)
    while chunk:
        file_name = f"{chunk[0][0]:019}-{uuid.uuid4().hex}.tokens"
        with file_system.open_output_stream(f"{token_dir}/{file_name}") as stream:
            writer = TokenWriter(stream, min_bit_width(encoder.vocabulary_size))
            while chunk and writer.n_tokens <= file_ids:
                writer.add(*chunk)
                chunk = next(encoded_chunks, None)
            doc_ids = writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "n_documents": [len(doc_ids)],
                "n_tokens": [writer.n_tokens],
            }
        )


def _read_batches(
    batches: Iterator[pa.RecordBatch], uri: str, between: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    file_system, token_dir = FileSystem.from_uri(uri)
    for batch in batches:
        for file_name, start_offset in zip(
            batch["file"].to_pylist(), batch["start"].to_pylist()
        ):
            with file_system.open_input_file(f"{token_dir}/{file_name}") as file:
                yield from _documents(TokenReader(file), start_offset, between)


def _documents(
    reader: TokenReader, start_offset: int, between: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    matching_rows = np.flatnonzero(
        (reader.doc_ids >= between[0]) & (reader.doc_ids <= between[1])
    )
    for chunk in slice_by_size(np.diff(reader.offsets)[matching_rows] * 4, SLICE_BYTES):
        rows = matching_rows[chunk]
        offsets = reader.offsets[rows[0] : rows[-1] + 2]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[rows],
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
