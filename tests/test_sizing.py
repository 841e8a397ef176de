from pathlib import Path

import pytest

from platewise import settings
from platewise.plans.scratch import store
from platewise.plans.sizing import fits_broadcast, is_small, stored_bytes


def get_parquet_size_bytes(directory: Path) -> int:
    return sum(file.stat().st_size for file in directory.rglob("*.parquet"))


def test_stored_bytes_counts_each_source_table_once(spark, tmp_path):
    large_df = store(
        spark.range(0, 1_000, numPartitions=5), str(tmp_path / "with space")
    )
    small_df = store(spark.range(10), str(tmp_path / "few"))
    assert stored_bytes(large_df.filter("id > 5")) == get_parquet_size_bytes(
        tmp_path / "with space"
    )
    joined_df = large_df.join(small_df, "id").join(large_df.groupBy("id").count(), "id")
    assert stored_bytes(joined_df) == get_parquet_size_bytes(tmp_path)


@pytest.mark.parametrize("spare, fits", [(0, True), (-1, False)])
def test_broadcast_threshold_is_inclusive(spark, tmp_path, spare, fits):
    session = spark.newSession()
    df = store(session.range(100), str(tmp_path / "table"))
    session.conf.set(
        settings.BROADCAST_BYTES.key, get_parquet_size_bytes(tmp_path) + spare
    )
    assert fits_broadcast(df) is fits


def test_dataframe_without_input_files_is_not_considered_small(spark):
    df = spark.createDataFrame([(1,)], "id long")
    assert not is_small(df) and not fits_broadcast(df)
