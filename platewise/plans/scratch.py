"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from platewise.session import is_local
from platewise.sources.filesystem import ManagedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
# Dictionary encoding is slow to write, and can make millions of ID pairs look small enough for
# Spark to broadcast them.
PLAIN_ENCODING = {"parquet.enable.dictionary": "false"}

_application_folders: dict[tuple[str, str], ManagedFolder] = {}
_scoped_folder: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch folder", default=None
)


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> ManagedFolder:
    root = shared_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        folder = ManagedFolder(spark, f"{root}/platewise-{uuid4().hex}")
        folder.remove_on_exit()
        _application_folders[key] = folder
    return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path, cleaned up when the application or enclosing `scratch_scope` exits."""
    parent = _scoped_folder.get() or _application_folder(spark)
    return f"{parent.location}/{label}-{uuid4().hex}"


@contextmanager
def _use_scratch_folder(folder: ManagedFolder) -> Iterator[None]:
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit. Required for long-running streams."""
    folder = ManagedFolder(spark, scratch_path(spark, "scope"))
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


class LoopScratch:
    """Scratch space for a loop in which each iteration reads only the previous one's output."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: ManagedFolder | None = None

    @contextmanager
    def step(self) -> Iterator[None]:
        """Run one iteration in a new folder, then delete the previous iteration's tables."""
        folder = ManagedFolder(self._spark, scratch_path(self._spark, "step"))
        with _use_scratch_folder(folder):
            yield
        if self._previous:
            self._previous.remove()
        self._previous = folder


def store(frame: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back."""
    frame.write.options(**options).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Downstream reads get column pruning and accurate size statistics.
    """
    return store(frame, scratch_path(frame.sparkSession, "table"), **PLAIN_ENCODING)


def materialize_with(frame: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    materialized = materialize(frame.observe(observation, *metrics))
    return materialized, observation.get
