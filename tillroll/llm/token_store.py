"""Compressed storage for token ids, with random access to individual documents.

Each document is one Zstandard frame of little-endian ids, and each file ends with its document ids and a seek table
with a checksum per frame (see `seekable`). Tasks write consecutive documents to uniquely named files. Spark then
commits a catalog of the files from successful attempts only, so failed or retried tasks can't corrupt the store.
"""

import json
import uuid
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import Batches, slice_by_cost, lengths_to_offsets
from tillroll.llm.documents import doc_id, sanitized_text
from tillroll.llm.seekable import FrameReader, FrameWriter
from tillroll.llm.tokenizing import TextEncoder
from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.sources import folders, sinks
from tillroll.sources.files import create_file, open_file

MAX_TOKENS_PER_FILE = 2**27
# Limits the size of the seek table and the number of catalog rows a task holds in memory.
MAX_DOCUMENTS_PER_FILE = 2**18
_BATCH_TOKENS = 2**20
# Rows with duplicate or null ids are range-partitioned by a text prefix of this length. Using the full text would
# make the sample that Spark collects to pick range boundaries too large.
_RANGE_CHARACTERS = 64

# Metadata tables stored next to the token files: one row per document, and one per file. The latter is written last.
_CATALOG_FOLDER = "catalog"
_FILES_FOLDER = "files"
_CATALOG_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "frame": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_TOKENS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)


def write_tokens(
    documents_df: DataFrame,
    folder: str,
    encoder: TextEncoder,
    level: int = 3,
    file_tokens: int = MAX_TOKENS_PER_FILE,
) -> None:
    """Tokenize each `text` in full and write a new store, sorted by ascending `doc_id` within and across files.

    Null text is treated as empty and stored as just the end id. Null ids sort first, rows with the same id are ordered
    by text, and duplicate rows are kept. Empty input produces a store with no token files. A file is closed after the
    document that brings it to `file_tokens`. Raises `FileExistsError` if the folder already holds a complete store; an
    incomplete one is rewritten.
    """
    spark = documents_df.sparkSession
    if sinks.is_complete(spark, folders.join_path(folder, _FILES_FOLDER)):
        raise FileExistsError(f"{folder} already holds tokens")
    texts_df = documents_df.select(doc_id(), sanitized_text())
    text_prefix = F.substring("text", 1, _RANGE_CHARACTERS)
    sorted_df = texts_df.repartitionByRange("doc_id", text_prefix).sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(
        _write_files,
        folder=folders.qualify_path(spark, folder),
        encoder=encoder,
        level=level,
        file_tokens=file_tokens,
    )
    sinks.replace_table(
        sorted_df.mapInArrow(write_partition, from_arrow_schema(_CATALOG_SCHEMA)),
        folders.join_path(folder, _CATALOG_FOLDER),
    )

    # File names sort in document order. This unpartitioned window processes only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    files_df = (
        _read_catalog(spark, folder)
        .groupBy("file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sinks.write_once(
        files_df.withColumn("start", start_offset),
        folders.join_path(folder, _FILES_FOLDER),
    )


def read_tokens(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all stored documents, or only those whose `doc_id` is in `doc_ids_df`.

    Only the selected frames are read and decompressed. Returns `doc_id`, `start` (the total tokens in all preceding
    documents), `n_tokens`, and `ids` packed as little-endian uint32. Unknown ids are ignored, and an id requested twice
    is treated as one request. A corrupt file fails the job with an error naming the file, and an incomplete store
    raises `FileNotFoundError`.
    """
    if not sinks.is_complete(spark, folders.join_path(folder, _FILES_FOLDER)):
        raise FileNotFoundError(f"{folder} holds no finished token store")
    files_df = spark.read.parquet(folders.join_path(folder, _FILES_FOLDER))
    if doc_ids_df is not None:
        catalog_df = _read_catalog(spark, folder)
        requested_df = doc_ids_df.select(doc_id())
        matched_df = catalog_df.join(
            requested_df,
            catalog_df["doc_id"].eqNullSafe(requested_df["doc_id"]),
            "left_semi",
        )
        # Each collected list is bounded by `MAX_DOCUMENTS_PER_FILE`.
        files_df = files_df.join(
            matched_df.groupBy("file").agg(
                F.sort_array(F.collect_list("frame")).alias("frames")
            ),
            "file",
        )
    read_partition = partial(_read_files, folder=folders.qualify_path(spark, folder))
    return files_df.repartition(get_shuffle_parallelism(spark)).mapInArrow(
        read_partition, from_arrow_schema(_TOKENS_SCHEMA)
    )


def _read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return sinks.read_with_schema(
        spark,
        folders.join_path(folder, _CATALOG_FOLDER),
        from_arrow_schema(_CATALOG_SCHEMA),
    )


def _write_files(
    batches: Batches, folder: str, encoder: TextEncoder, level: int, file_tokens: int
) -> Batches:
    encoded_docs = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]))
        for batch in batches
    )
    for file_index, first_doc in enumerate(encoded_docs):
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.zst"
        doc_ids, lengths, tokens_written = [], [], 0
        with create_file(f"{folder}/{file_name}") as file:
            writer = FrameWriter(file, level)
            for document_id, tokens in chain([first_doc], encoded_docs):
                writer.add(tokens)
                doc_ids.append(document_id)
                lengths.append(len(tokens) // encoder.id_type.itemsize)
                tokens_written += lengths[-1]
                if (
                    tokens_written >= file_tokens
                    or len(doc_ids) == MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish(
                json.dumps(
                    {"id_type": encoder.id_type.str, "doc_ids": doc_ids}
                ).encode()
            )
        yield pa.record_batch(
            [doc_ids, [file_name] * len(doc_ids), np.arange(len(doc_ids)), lengths],
            schema=_CATALOG_SCHEMA,
        )


def _read_files(batches: Batches, folder: str) -> Batches:
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = f"{folder}/{file_info['file']}"
        with open_file(path) as file:
            yield from _read_documents(
                FrameReader(file, path), file_info["start"], file_info.get("frames")
            )


def _read_documents(
    reader: FrameReader, file_start: int, frames: list[int] | None
) -> Batches:
    metadata = json.loads(reader.label())
    id_type = np.dtype(metadata["id_type"])
    doc_ids = pa.array(metadata["doc_ids"], pa.int64())
    lengths = reader.sizes // id_type.itemsize
    starts = file_start + lengths_to_offsets(lengths)
    frame_indices = np.arange(len(lengths)) if frames is None else np.array(frames)
    for batch_slice in slice_by_cost(lengths[frame_indices], _BATCH_TOKENS):
        batch_frames = frame_indices[batch_slice]
        token_ids = [
            np.frombuffer(content, id_type).astype("<u4").tobytes()
            for content in reader.frames(batch_frames)
        ]
        yield pa.record_batch(
            [
                doc_ids.take(batch_frames),
                starts[batch_frames],
                lengths[batch_frames],
                token_ids,
            ],
            schema=_TOKENS_SCHEMA,
        )
