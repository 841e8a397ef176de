"""Readers and writers for the JSON Lines and CSV folders exchanged between batch jobs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    inline,
    lit,
    raise_error,
    variant_get,
)

from platewise.functions.json_values import with_json_object
from platewise.sources import filesystem, schemas

_LOG = logging.getLogger(__name__)

JSON_WRITE_OPTIONS = {"ignoreNullFields": "false"}
# Gzip files are not splittable, so cap the number of records per file.
_COMPRESSION_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}

# RFC 4180 quoting. Null is an empty field and the empty string is a pair of quotes.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads a quoted empty string as null unless `nullValue` is overridden. The sentinel is a
# Unicode non-character; unquoted empty fields are still read as null.
_NULL_SENTINEL = chr(0xFFFF)


def read_json(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON Lines. Fields that are missing or cannot be parsed as their type become null."""
    return spark.read.json(folder, schema=schema)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each raw line into `value` and parse it into `record` if it is a single JSON object."""
    return with_json_object(spark.read.text(folder), "value", "record")


def quarantine(spark: SparkSession, output_folder: str, **inputs: str) -> None:
    """Copy any malformed lines (neither blank nor a JSON object) from each named input to
    `_quarantine/<name>` under `output_folder`. Readers of the output ignore that path.
    """
    for name, folder in inputs.items():
        malformed = read_lines(spark, folder).filter(
            r"record IS NULL AND value RLIKE '\\S'"
        )
        if count := malformed.count():
            target = f"{output_folder}/_quarantine/{name}"
            malformed.select("value").write.text(target)
            _LOG.warning(
                "%d malformed lines of %s were copied to %s", count, folder, target
            )


def read_json_strictly(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read JSON Lines, failing on any line that is not one complete object matching `schema`.

    Spark's FAILFAST mode is not enough: it accepts blank lines, arrays and trailing text.
    """
    lines = read_lines(spark, folder)
    parse_error = raise_error(concat(lit("malformed JSON line: "), "value"))
    typed_record = variant_get(
        coalesce("record", parse_error), "$", f"STRUCT<{schema}>"
    )
    return lines.select(inline(array(typed_record)))


def read_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read reviews from JSON Lines; stars may be written as `5` or `5.0`."""
    return read_json(spark, folder, schemas.review_schema(stars="DOUBLE"))


def read_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the eight business fields that the jobs use from JSON Lines."""
    return read_json(spark, folder, schemas.LISTING)


def read_csv(
    spark: SparkSession, folder: str, schema: str, header: bool = False
) -> DataFrame:
    """Read CSV, binding the columns of `schema` by position."""
    reader = spark.read.options(**_CSV_OPTIONS, nullValue=_NULL_SENTINEL)
    return reader.csv(
        folder, schema=schema, header=header, multiLine=True, mode="FAILFAST"
    )


def write_json(
    rows: DataFrame, folder: str, *, single_file: bool = False, compressed: bool = False
) -> None:
    """Write JSON Lines to a new folder. With `single_file`, only the write stage runs as one task.

    With `compressed`, files are gzipped; readers decompress them transparently.
    """
    options = JSON_WRITE_OPTIONS | (_COMPRESSION_OPTIONS if compressed else {})
    if single_file:
        rows = rows.repartition(1)
        options = options | {"maxRecordsPerFile": "0"}
    rows.write.options(**options).json(folder)


def write_csv(
    rows: DataFrame,
    folder: str,
    *,
    header: bool = False,
    order: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Write CSV to a new folder. With `order`, rows are sorted across part files in name order."""
    if single_file:
        rows = rows.repartition(1)
    elif order:
        rows = rows.repartitionByRange(*order)
    if order:
        rows = rows.sortWithinPartitions(*order)
    rows.write.options(**_CSV_OPTIONS).csv(folder, header=header)


@contextmanager
def output_to(
    spark: SparkSession, folder: str, replace: bool, inputs: Sequence[str] = ()
) -> Iterator[str]:
    """Yield the write path for `folder`, using a staging folder when replacing existing output.

    Fails before any work is done if `folder` overlaps an input, or if it exists and `replace` is
    not set. A replacement is staged in a sibling folder and swapped in once complete, so a failed
    job leaves the previous output intact. The previous output is retained as a sibling backup
    named `_replaced-<time>-<name>`, which Spark's readers ignore. If a job is interrupted during
    the swap, the next run completes it first.
    """
    for source in inputs:
        if filesystem.paths_overlap(spark, folder, source):
            raise ValueError(f"output folder {folder} overlaps the input {source}")
    finish_replacement(spark, folder)
    if not filesystem.exists(spark, folder):
        yield folder
        return
    if not replace:
        raise FileExistsError(f"output folder already exists: {folder}")

    parent, name = _parent_and_label(spark, folder)
    suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{name}"
    staging_path = f"{parent}/_incoming-{suffix}"
    yield staging_path
    filesystem.rename(spark, folder, f"{parent}/_replaced-{suffix}")
    filesystem.rename(spark, staging_path, folder)


def finish_replacement(spark: SparkSession, folder: str) -> None:
    """Move staged output into `folder` if a job was interrupted after backing up the old output.

    The backup is only created once the staged write completes, so partial output is never promoted.
    """
    if filesystem.exists(spark, folder):
        return
    parent, name = _parent_and_label(spark, folder)
    siblings = filesystem.child_names(spark, parent)
    for sibling in reversed(siblings):
        prefix, _, suffix = sibling.partition("-")
        is_staged_output = prefix == "_incoming" and suffix.partition("-")[2] == name
        if is_staged_output and f"_replaced-{suffix}" in siblings:
            filesystem.rename(spark, f"{parent}/{sibling}", folder)
            return


def _parent_and_label(spark: SparkSession, folder: str) -> tuple[str, str]:
    parent, _, name = filesystem.qualify_path(spark, folder).rpartition("/")
    # Escape "=", or partition discovery would pick up the folder despite its leading underscore.
    return parent, name.replace("%", "%25").replace("=", "%3D")
