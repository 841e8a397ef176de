"""Tests for versioned tables and the merge and refresh jobs built on them."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error

from platewise import settings
from platewise.jobs.refresh import ProfileStore, ServedRecommendations
from platewise.jobs.upsert import RestaurantStore, ReviewStore
from platewise.plans.clustering import ClusteredTable
from platewise.sources import filesystem, stored
from tests.support import make_feed, make_review, collect_sorted_rows, table


def pairs(spark, **values):
    return spark.createDataFrame(list(values.items()), "key STRING, value BIGINT")


def test_merge_is_atomic_and_retryable(spark, tmp_path):
    keyed_table = stored.KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.merge(pairs(spark, a=1, b=2))
    with pytest.raises(PySparkException):
        keyed_table.merge(
            pairs(spark, a=5).withColumn("value", raise_error("key").cast("long"))
        )
    assert (keyed_table.version, collect_sorted_rows(keyed_table.read())) == (
        0,
        [("a", 1), ("b", 2)],
    )

    keyed_table.merge(pairs(spark, a=5, b=0, c=7), delete_when=col("value") == 0)
    keyed_table.merge(pairs(spark, a=99), version=1)
    assert collect_sorted_rows(keyed_table.read()) == [("a", 5), ("c", 7)]
    assert collect_sorted_rows(keyed_table.read(0)) == [("a", 1), ("b", 2)]


def test_snapshots_limit_files_read_without_changing_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "VERSIONS_PER_SNAPSHOT", 2)
    keyed_table = stored.KeyedTable(spark, f"{tmp_path}/keyed", ["key"])
    counter_table = stored.CounterTable(spark, f"{tmp_path}/counters", ["key"], "value")
    for changes in [{"a": 1, "b": 1}, {"b": 2, "c": 1}, {"a": -1}, {"c": 4}]:
        keyed_table.merge(pairs(spark, **changes), delete_when=col("value") < 0)
        counter_table.add(pairs(spark, **changes))

    assert collect_sorted_rows(keyed_table.read()) == [("b", 2), ("c", 4)]
    assert collect_sorted_rows(counter_table.read()) == [("b", 3), ("c", 5)]
    assert collect_sorted_rows(counter_table.increments_after(1)) == [
        ("a", -1),
        ("c", 4),
    ]
    assert (
        len({path.rsplit("/", 1)[0] for path in keyed_table.read().inputFiles()}) == 2
    )


def test_profiles_exclude_superseded_review_versions(spark, lexicon, tmp_path):
    review_to_edit = make_review("u", "A", 1, "pizza cheap pizza bad pizza bad")
    review_to_move = make_review("u", "B", 5, "good patio")
    review_store = ReviewStore(spark, f"{tmp_path}/r")
    profile_store = ProfileStore(spark, f"{tmp_path}/p")
    review_store.load(table(spark, "reviews", [review_to_edit, review_to_move]))
    edits = [
        review_to_edit | {"text": "table"},
        review_to_move | {"business_id": "A", "text": "table"},
    ]
    review_store.merge(make_feed(spark, [json.dumps(edit) for edit in edits]))
    profile_store.refresh(review_store, lexicon)
    assert collect_sorted_rows(profile_store.read()) == [
        ("A", 2, 3.0, 0.0, 0.0, 0.0, 0.0)
    ]


def test_stale_update_does_not_restore_deleted_restaurant(spark, tmp_path):
    listing = {"business_id": "A", "categories": "Restaurants"}
    store = RestaurantStore(spark, str(tmp_path))
    store.load(table(spark, "businesses", [listing]))
    store.merge(
        make_feed(spark, [json.dumps(listing | {"categories": "Shopping"})], first_id=2)
    )
    store.merge(
        make_feed(spark, [json.dumps(listing | {"name": "Renamed"})], first_id=1)
    )
    assert store.read().isEmpty()
    assert collect_sorted_rows(store.actions(), "categories", "action") == [
        ("Shopping", "deleted")
    ]


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and count the rows output by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "parquet" in node.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_point_lookup_scans_small_fraction_of_large_table(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set(settings.BROADCAST_BYTES.key, 0)
    large_df = session.range(1_000_000, numPartitions=2).selectExpr(
        "id AS key", "1L AS value"
    )
    single_key_df = session.sql("SELECT 777L AS key, 5L AS value")
    counter_table = stored.CounterTable(session, str(tmp_path), ["key"], "value")
    counter_table.add(large_df)
    counter_table.add(single_key_df)
    clustered_table = ClusteredTable(large_df, ["key"])

    for result_df, expected_value in [
        (counter_table.read(only=single_key_df), 6),
        (clustered_table.rows_for(single_key_df), 1),
    ]:
        assert 0 < count_scanned_rows(result_df) < 50_000
        assert collect_sorted_rows(result_df) == [(777, expected_value)]
    assert counter_table.read(only=large_df.filter("key % 999 = 0")).count() == 1_002
    assert counter_table.read(only=single_key_df.limit(0)).isEmpty()


def test_writer_lists_table_directory_only_once(spark, tmp_path, monkeypatch):
    keyed_table = stored.KeyedTable(spark, str(tmp_path), ["key"])
    keyed_table.merge(pairs(spark, a=1))
    monkeypatch.delattr(filesystem, "child_names")
    keyed_table.merge(pairs(spark, b=2))
    assert collect_sorted_rows(keyed_table.read()) == [("a", 1), ("b", 2)]


def test_failed_publish_preserves_served_recommendations(spark, tmp_path):
    def make_recommendations(*rows):
        return spark.createDataFrame(
            rows, "user_id STRING, business_id STRING, score DOUBLE"
        )

    old_df = make_recommendations(("u", "A", 1.0), ("u", "B", 2.0))
    new_df = make_recommendations(("u", "B", 3.0), ("v", "A", 1.0))
    ServedRecommendations(spark, str(tmp_path)).publish(old_df)
    failing_df = new_df.withColumn(
        "score", expr("if(user_id = 'v', raise_error('stop'), score)")
    )
    with pytest.raises(PySparkException):
        ServedRecommendations(spark, str(tmp_path)).publish(failing_df)

    served = ServedRecommendations(spark, str(tmp_path))
    assert collect_sorted_rows(served.table.read()) == collect_sorted_rows(old_df)
    served.publish(new_df)
    served.publish(new_df)
    assert collect_sorted_rows(served.compared_with(0)) == [
        ("u", "A", "dropped", 1.0, None),
        ("u", "B", "kept", 2.0, 3.0),
        ("v", "A", "added", None, 1.0),
    ]
