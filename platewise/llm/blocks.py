"""Store a corpus as materialized, compressed blocks of complete rows.

Operators that compute corpus-wide results and then make a second pass over the documents key those
results by block ID. The rows need no join key of their own, the text is shuffled only once and in
compressed form, and there is no data skew because all blocks are about the same size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewise.llm import settings
from platewise.llm.arrays import text_slices
from platewise.llm.storage import materialize, tasks_for
from platewise.llm.words import Words


@dataclass(frozen=True)
class Blocks:
    """`frame` holds each `block` ID and its serialized `rows`. Row `i` has unique ID `block + i`."""

    frame: DataFrame
    count: int
    n_words: int

    @classmethod
    def of(cls, docs: DataFrame) -> "Blocks":
        """Materialize all columns of `docs` as blocks. Requires a `text` column."""
        max_bytes = settings.BLOCK_BYTES.of(docs)
        column_names = docs.columns

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                *columns, row_ids = batch.columns
                rows = pa.record_batch(columns, column_names)
                for row_slice in text_slices(rows["text"], max_bytes):
                    n_words = len(Words(rows["text"][row_slice]))
                    block = [
                        row_ids[row_slice][:1],
                        [n_words],
                        [_compress(rows[row_slice])],
                    ]
                    yield pa.record_batch(block, ["block", "n_words", "rows"])

        renamed_df = docs.toDF(*(f"c{i}" for i in range(len(column_names))))
        indexed_df = renamed_df.withColumn("place", monotonically_increasing_id())
        blocks_df = materialize(
            indexed_df.mapInArrow(
                split_into_blocks, "block long, n_words long, rows binary"
            )
        )
        count, n_words = blocks_df.agg(F.count("*"), F.sum("n_words")).first()
        return cls(blocks_df.drop("n_words"), count, n_words or 0)

    def map(
        self, func: Callable[[int, pa.Table], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply `func(block_id, rows)` to each block."""

        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["rows"]):
                    yield func(block_id.as_py(), _expand(payload))

        return self.frame.mapInArrow(map_batches, schema)

    def revisit(
        self,
        annotations_df: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup on `block` and apply `func(block_id, rows, annotations)` to each block."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        # Spark passes timestamps in the session time zone but expects them back in UTC.
        arrow_schema = to_arrow_schema(schema)

        def process_block(block_table: pa.Table, annotations: pa.Table) -> pa.Table:
            block_id = block_table["block"][0].as_py()
            rows = _expand(block_table["rows"][0])
            return func(block_id, rows, annotations).cast(arrow_schema)

        num_tasks = tasks_for(annotations_df, self.count)
        left, right = (
            df.repartition(num_tasks, "block").groupBy("block")
            for df in (self.frame, annotations_df)
        )
        return left.cogroup(right).applyInArrow(process_block, schema)


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _expand(payload: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_buffer(), options=options).read_all()
