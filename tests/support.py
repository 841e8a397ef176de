"""Shared test data builders and DataFrame comparison helpers."""

import os
from datetime import datetime, timedelta
from itertools import count

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from platewise.queries import sql
from platewise.sources import schemas
from platewise.sources.tables import table_path

START = datetime(2024, 1, 1)

_ids = count()


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the SQL statement `name` in DuckDB against the tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(sql.get_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a small tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    pandas_dfs = (table.sort_by(sort_keys).to_pandas() for table in (actual, expected))
    pd.testing.assert_frame_equal(*pandas_dfs, rtol=1e-9, atol=1e-12)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of input table `name`. Missing fields are null."""
    return spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(2)


def make_review(
    user: str | None, business: str | None, stars: int | None, text=None, **fields
) -> dict:
    base_fields = {
        "user_id": user,
        "business_id": business,
        "stars": stars,
        "text": text,
    }
    return {"review_id": f"r{next(_ids):06d}"} | base_fields | fields


def make_feed(
    spark: SparkSession, lines: list[str | None], first_id: int = 0
) -> DataFrame:
    """Create a feed DataFrame of raw lines from a single file, received one minute apart."""
    rows = [
        (line_id, "lines.json", START + timedelta(minutes=line_id), line)
        for line_id, line in enumerate(lines, first_id)
    ]
    return spark.createDataFrame(rows, schemas.FEED).coalesce(2)
