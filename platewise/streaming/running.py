"""Sources, sinks and query startup shared by the streaming jobs.

The jobs accept arbitrarily late data, so they set no watermark and never evict state. State is
kept in RocksDB rather than on the heap, unless the session configures another state store.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from platewise.plans.scratch import scratch_path, scratch_scope
from platewise.session import is_local
from platewise.sources import filesystem, schemas
from platewise.sources.tables import read_table, table_path

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    files_per_batch: int | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream the Parquet or JSON files that land in `folder`, using the schema of `table`."""
    schema = schemas.TABLES[table]
    if (table, file_format) == ("reviews", "json"):
        schema = schemas.review_schema(stars="DOUBLE")
    reader = spark.readStream.format(file_format).schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def replay(
    spark: SparkSession, folder: str, table: str, min_batches: int = 3
) -> DataFrame:
    """Replay a stored table in micro-batches, repartitioning it first if it has too few files."""
    df = read_table(spark, folder, table)
    source_path = table_path(folder, table)
    num_files = len(df.inputFiles())
    if num_files < min_batches:
        source_path = scratch_path(spark, table)
        num_files = min_batches
        df.repartition(num_files).write.parquet(source_path)
    return read_stream(spark, source_path, table, num_files // min_batches)


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by `key`, keeping the first row to arrive.

    Streaming deduplication has no map-side step before its shuffle, so all duplicates of a hot key
    would go to one task. Deduplicating within each Arrow batch first reduces that skew.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), batch[key]))

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        [key]
    )


class StreamJob:
    """Base class for streaming jobs that store their checkpoints and output under one folder.

    Restarting a job on the same folder resumes it from its checkpoints. By default it processes
    all available data and stops; with a `trigger_interval` such as "1 minute" it keeps running.
    """

    def __init__(
        self, spark: SparkSession, folder: str, trigger_interval: str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )

    def wait(self) -> None:
        """Block until the job ends. If one of its queries fails, the others are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        while self.queries:
            self.queries.pop().stop()

    def _launch(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        )
        with _temporary_conf_defaults(self.spark, _state_settings(self.spark)):
            self.queries.append(writer.trigger(**self._trigger).start())

    def _append(self, df: DataFrame, name: str) -> None:
        """Append to the subfolder `name`. Spark's file sink writes each row exactly once."""
        writer = df.writeStream.format("parquet")
        self._launch(writer.option("path", f"{self.folder}/{name}"), name)

    def _publish(self, name: str, batch_id: int, write: Callable[[str], None]) -> None:
        """Commit a micro-batch's files to the subfolder `name`, atomically and idempotently.

        Files are written to a staging directory that readers ignore, which is renamed on completion.
        """
        batch_path = f"{self.folder}/{name}/batch={batch_id}"
        if not filesystem.exists(self.spark, batch_path):
            staging_path = f"{self.folder}/{name}/_incoming-{uuid4().hex}"
            write(staging_path)
            filesystem.rename(self.spark, staging_path, batch_path)

    def _for_each_batch(
        self,
        df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `process_batch` with each micro-batch and its ID, which is stable across replays.

        The batch is materialized first, so `process_batch` can read it repeatedly without rerunning
        the stateful operators, and can use adaptive query execution, which streaming queries lack.
        """

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_path = scratch_path(self.spark, "batch")
                batch_df.write.parquet(batch_path)
                process_batch(
                    self.spark.read.schema(batch_df.schema).parquet(batch_path),
                    batch_id,
                )

        self._launch(df.writeStream.outputMode(mode).foreachBatch(on_batch), "batches")


def _state_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _STATE_STORE_CONF
    # Spark's default would open 200 state stores per stateful operator on a single machine.
    num_cores = spark.sparkContext.defaultParallelism
    return _STATE_STORE_CONF | {"spark.sql.shuffle.partitions": str(num_cores)}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset config keys. A query copies the session conf on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
