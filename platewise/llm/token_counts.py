"""Find document boundaries and token counts in flat, unindexed token files.

Each file is a raw array of token ids in which a separator ends each document. Files are split into
blocks by byte range, so many tasks can read one large file in parallel. Each task finds its block's
separators with a single vectorised comparison. A prefix scan then gives each block the number of
preceding documents and the end offset of the last one, even if that is many blocks earlier.
"""

import math
import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, expr, lit, posexplode

from platewise.llm.storage import materialize, tasks_for, total
from platewise.plans.joins import explode_range

BLOCK_TOKENS = 1 << 21
# Blocks per span. The two-level prefix scan runs within each span, then over the span totals.
SPAN_BLOCKS = 4096


def arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path (local, HDFS, S3 or GCS) to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def scan_token_files(
    spark: SparkSession,
    location: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
    span_blocks: int = SPAN_BLOCKS,
) -> DataFrame:
    """Return one row per document in the files at `location`, reading ids as NumPy type `dtype`.

    The columns are `file`, `position` (zero-based document index within the file), `start` (token
    offset), `n_tokens` (excluding the separator) and `terminated` (false for tokens after a file's
    last separator). Consecutive separators produce a document with 0 tokens, and duplicate
    documents are all reported. Empty files and directories produce no rows. A file that ends with
    a truncated token id raises an error.
    """
    token_bytes = np.dtype(dtype).itemsize
    if block_tokens < 1 or not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(
            f"blocks need a token, and the separator must be a value of {dtype}"
        )

    def find_document_ends(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (file, length, block) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                if length % token_bytes:
                    raise ValueError(
                        f"{file} does not hold whole ids of {token_bytes} bytes"
                    )
                start = block * block_tokens
                file_tokens = length // token_bytes
                count = min(block_tokens, file_tokens - start)
                filesystem, path = arrow_location(file)
                with filesystem.open_input_file(path) as stream:
                    tokens = np.frombuffer(
                        stream.read_at(count * token_bytes, start * token_bytes), dtype
                    )
                ends = start + np.flatnonzero(tokens == separator)
                if start + count == file_tokens and tokens[-1] != separator:
                    ends = np.append(ends, file_tokens)
                yield batch[row : row + 1].append_column("ends", pa.array([ends]))

    files = (
        spark.read.format("binaryFile")
        .load(location)
        .selectExpr("path AS file", "length")
    )
    block_bytes = block_tokens * token_bytes
    n_blocks = math.ceil(total(files, "length") / block_bytes)
    blocks = materialize(
        files.filter("length > 0")
        .withColumn("block", explode_range(expr(f"(length - 1) div {block_bytes} + 1")))
        .repartition(tasks_for(files, n_blocks), "file", "block")
        .mapInArrow(
            find_document_ends, "file string, length long, block long, ends array<long>"
        )
    )
    return (
        blocks.join(_block_prefix_totals(blocks, span_blocks), ["file", "block"])
        .withColumn(
            "previous", expr("slice(array_prepend(ends, last_end), 1, size(ends))")
        )
        .select(
            "file", "length", "documents", posexplode(arrays_zip("previous", "ends"))
        )
        .selectExpr(
            "file",
            "documents + pos AS position",
            "col.previous + 1 AS start",
            "col.ends - col.previous - 1 AS n_tokens",
            f"col.ends < length div {token_bytes} AS terminated",
        )
    )


def _block_prefix_totals(blocks: DataFrame, span_blocks: int) -> DataFrame:
    """Return, per block, the number of `documents` ending earlier in its file and their `last_end`."""

    def scan_preceding(
        df: DataFrame, partition_cols: list[str], order_col: str, prefix: str
    ) -> DataFrame:
        preceding_rows = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return df.select(
            *partition_cols,
            order_col,
            coalesce(F.sum("n").over(preceding_rows), lit(0)).alias(f"{prefix}_n"),
            F.max("end").over(preceding_rows).alias(f"{prefix}_end"),
        )

    block_totals = blocks.selectExpr(
        "file",
        "block",
        f"block div {span_blocks} AS span",
        "size(ends) AS n",
        "array_max(ends) AS end",
    )
    span_totals = block_totals.groupBy("file", "span").agg(
        F.sum("n").alias("n"), F.max("end").alias("end")
    )
    block_prefixes = scan_preceding(block_totals, ["file", "span"], "block", "near")
    span_prefixes = scan_preceding(span_totals, ["file"], "span", "far")
    return block_prefixes.join(span_prefixes, ["file", "span"]).selectExpr(
        "file",
        "block",
        "near_n + far_n AS documents",
        "coalesce(near_end, far_end, -1) AS last_end",
    )
