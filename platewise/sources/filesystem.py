"""Path utilities for any file system supported by the session's Hadoop configuration."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    fs, path = _resolve(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with its scheme and without a trailing slash."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString().rstrip("/")


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    first_path, second_path = (
        f"{qualify_path(spark, location)}/" for location in (first, second)
    )
    return first_path.startswith(second_path) or second_path.startswith(first_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A folder created and owned by this process, and therefore safe to delete."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._system, self._path = _resolve(spark, location)
        if self._system.exists(self._path):
            raise FileExistsError(location)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
