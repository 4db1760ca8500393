"""Compute document lengths in flat, unindexed token files by scanning for separator tokens.

Files are split into fixed-size blocks, so one huge file gets the same parallelism as many small ones. Each task finds
the end-of-document ids in a block with one vectorised comparison. A document can span many blocks, so a prefix scan
over per-block summary rows gives each block the number of preceding documents and the position where the last one ends.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.llm.arrays import Batches
from tillroll.operators.sizes import get_shuffle_parallelism
from tillroll.sources.files import open_file
from tillroll.sources.folders import materialize

BLOCK_TOKENS = 2**21

_BLOCKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "first": pa.int64(),
        "ends": pa.list_(pa.int64()),
        "open_end": pa.int64(),
    }
)


def list_token_files(
    spark: SparkSession, folder: str, pattern: str = "*.bin"
) -> DataFrame:
    """Recursively list the `path` and `length` of the matching files in `folder`, without opening them."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return reader.load(str(folder)).select("path", "length")


def count_tokens(
    files_df: DataFrame,
    end_id: int,
    id_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Count the tokens of each document in the listed files (`path`, `length` in bytes) of NumPy dtype `id_type`.

    Returns one row per document: `path`, `number` (zero-based index in the file), `start` (token offset in the file),
    `n_tokens` (including the end id) and `terminated`. Tokens after a file's last end id count as a document with
    `terminated` set to false. Two consecutive end ids produce a one-token document. Empty files, null paths or lengths
    and an empty listing produce no rows, and duplicate paths are counted once. A file truncated in the middle of an id
    fails the job with an error naming the file.
    """
    if block_tokens < 1 or not np.iinfo(id_type).min <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"a block needs a token, and the end id must fit {id_type}")
    block_bytes = block_tokens * np.dtype(id_type).itemsize
    valid_files_df = files_df.where(F.col("path").isNotNull() & (F.col("length") > 0))
    blocks_df = (
        valid_files_df.groupBy("path")
        .agg(F.max("length").cast("bigint").alias("length"))
        .withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))),
        )
        .repartition(get_shuffle_parallelism(files_df.sparkSession))
    )
    scan_partition = partial(
        _scan_blocks, end_id=end_id, id_type=np.dtype(id_type), block_bytes=block_bytes
    )
    scanned_df = materialize(
        blocks_df.mapInArrow(scan_partition, from_arrow_schema(_BLOCKS_SCHEMA))
    )

    # Each window partition holds only one narrow row per block of a file.
    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summary_df = scanned_df.select(
        "path",
        "first",
        F.size("ends").alias("count"),
        F.element_at("ends", -1).alias("last"),
    )
    prefix_df = summary_df.select(
        "path",
        "first",
        F.zeroifnull(F.sum("count").over(preceding_blocks)).alias("ended_before"),
        F.zeroifnull(F.max("last").over(preceding_blocks)).alias("end_before"),
    )
    starts = F.slice(F.array_prepend("ends", F.col("end_before")), 1, F.size("ends"))
    spans = F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))
    return (
        scanned_df.join(prefix_df, ["path", "first"])
        .select(
            "path",
            "ended_before",
            "open_end",
            F.posexplode(spans).alias("place", "span"),
        )
        .select(
            "path",
            (F.col("ended_before") + F.col("place")).alias("number"),
            "span.start",
            (F.col("span.end") - F.col("span.start")).alias("n_tokens"),
            (~F.col("span.end").eqNullSafe(F.col("open_end"))).alias("terminated"),
        )
    )


def _scan_blocks(
    batches: Batches, end_id: int, id_type: np.dtype, block_bytes: int
) -> Batches:
    """Yield each block's exclusive document end offsets, relative to the file start. Skip blocks that have none."""
    for batch in batches:
        for path, length, offset in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            size = min(block_bytes, length - offset)
            with open_file(path) as file:
                data = file.read_at(size, offset)
            if len(data) != size or size % id_type.itemsize:
                raise OSError(
                    f"{path} is cut short: it doesn't hold {length} bytes of whole ids"
                )
            tokens = np.frombuffer(data, id_type)
            token_offset = offset // id_type.itemsize
            ends = token_offset + 1 + np.flatnonzero(tokens == end_id)
            unterminated_end = None
            if offset + size == length and tokens[-1] != end_id:
                unterminated_end = token_offset + len(tokens)
                ends = np.append(ends, unterminated_end)
            if len(ends):
                yield pa.record_batch(
                    [[path], [token_offset], [ends], [unterminated_end]],
                    schema=_BLOCKS_SCHEMA,
                )
