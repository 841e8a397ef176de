"""Jobs return the same rows when their IDs are replaced with short surrogate keys."""

import pytest

from platewise import queries, settings
from platewise.plans import short_ids
from platewise.plans.joins import SkewedFacts
from platewise.plans.scratch import materialize
from tests.support import assert_same_rows, collect_sorted_rows

SHORT_ID_JOBS = [
    "recommendation_reasons",
    "recommendation_refresh",
    "approx_recommend_top_k",
    "predicted_scores",
    "recommend_top_k",
    "item_communities",
    "item_pagerank",
]


@pytest.fixture(scope="module")
def shortening(spark):
    session = spark.newSession()
    session.conf.set(settings.SHORT_ID_BYTES.key, -1)
    return session


def test_surrogate_keys_are_short_order_preserving_and_reversible(shortening):
    original_ids = sorted(
        ["", "-", "Z", "_", "a", "é", *(f"{'long' * 6}{n}" for n in range(80))]
    )
    rows = [
        (original_id, original_id, index)
        for index, original_id in enumerate([None, *original_ids])
    ] * 2
    df = shortening.createDataFrame(
        rows, "user_id string, business_id string, place int"
    )
    id_mapping = short_ids.ShortIds(df)
    shortened_df = id_mapping.shorten(df)
    assert [row[2] for row in collect_sorted_rows(shortened_df)] == sorted(
        row[2] for row in rows
    )
    assert {len(row[0]) for row in collect_sorted_rows(shortened_df.dropna())} == {7}
    assert collect_sorted_rows(id_mapping.restore(shortened_df)) == collect_sorted_rows(
        df
    )


def test_hot_keys_are_detected_via_buckets(spark):
    session = spark.newSession()
    session.conf.set(settings.EXPANDING_BYTES.key, 1)
    session.conf.set(settings.ROWS_PER_TASK.key, 100)
    df = materialize(
        session.range(9_000).selectExpr("id", "if(id < 250, 0, id) AS key")
    )
    assert collect_sorted_rows(SkewedFacts(df, "key")._hot_keys) == [(0, 3)]
    assert SkewedFacts(df, "id")._hot_keys is None


@pytest.mark.parametrize("name", SHORT_ID_JOBS)
def test_large_input_uses_short_ids_without_changing_results(
    spark, shortening, awkward_dir, monkeypatch, name
):
    query = queries.get_query_registry()[name]
    replaced_columns = []
    original_replaced = short_ids._replaced
    expected = query(spark, awkward_dir).toArrow()
    monkeypatch.setattr(
        short_ids,
        "_replaced",
        lambda *args: replaced_columns.append(args[1]) or original_replaced(*args),
    )
    assert_same_rows(query(shortening, awkward_dir), expected)
    assert {"user_id", "business_id"} <= set(replaced_columns)
