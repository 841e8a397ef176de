"""Tests for the recommender and its downstream tables against hand-computed results."""

import pytest

from platewise.operators import catalog, cooccurrence, ratings, recommender, serving
from platewise.operators.pruned_recommender import approx_recommend_top_k
from platewise.plans import kernels
from platewise.sources import schemas
from tests.support import assert_same_rows, make_review, collect_sorted_rows, table

LISTINGS = [
    dict(zip(["business_id", "city", "state", "stars", "categories"], row))
    for row in [
        ("A", "Alton", "AA", 4.0, "Restaurants, American"),
        ("B", "Alton", "AA", 4.5, "Chinese, Restaurants"),
        ("C", "Alton", "AA", 5.0, "Restaurant Supplies"),
        ("D", "Alton", "AA", 3.0, "restaurants"),
        ("E", "Brook", "BB", 4.0, None),
        ("F", "Brook", "BB", 2.0, "Shopping"),
    ]
]
HISTORIES = {
    "u1": "A5 B3",
    "u2": "A4 C2 D2",
    "u3": "B4 B2 E5",
    "u4": "F1",
    "u5": "A3 Z4",
}
RATINGS = [
    make_review(user, business, int(stars))
    for user, history in HISTORIES.items()
    for business, stars in history.split()
]
INVALID_RATINGS = [
    make_review(None, "A", 5),
    make_review("u1", None, 5),
    make_review("u4", "E", None),
]


def input_tables(spark):
    return table(spark, "reviews", RATINGS + INVALID_RATINGS), table(
        spark, "businesses", LISTINGS
    )


def test_filter_restaurants_matches_case_sensitive_substring(spark):
    _, businesses_df = input_tables(spark)
    assert collect_sorted_rows(
        catalog.filter_restaurants(businesses_df), "business_id"
    ) == [("A",), ("B",), ("C",)]


def test_row_totals_include_repeat_reviews_self_pairs_and_unlisted_businesses(spark):
    weights_df = cooccurrence.item_weights(input_tables(spark)[0])
    totals = dict(collect_sorted_rows(weights_df, "item", "row_total"))
    assert totals == {"A": 7, "B": 8, "C": 3, "D": 3, "E": 3, "F": 1, "Z": 2}
    assert collect_sorted_rows(
        weights_df.filter("item = 'F'"), "neighbor", "weight"
    ) == [("F", 1.0)]


def test_scores_are_normalized_by_candidate_row_total(any_spark):
    assert collect_sorted_rows(
        recommender.recommend_top_k(*input_tables(any_spark), k=2)
    ) == [
        ("u1", "C", 5 / 3),
        ("u1", "D", 5 / 3),
        ("u2", "B", 4 / 8),
        ("u3", "A", 6 / 7),
        ("u5", "C", 1.0),
        ("u5", "D", 1.0),
    ]


def test_ties_are_broken_by_descending_business_id(spark):
    top_k_df = recommender.recommend_top_k(*input_tables(spark), k=1)
    assert dict(collect_sorted_rows(top_k_df, *top_k_df.columns[:2])) == {
        "u1": "D",
        "u2": "B",
        "u3": "A",
        "u5": "D",
    }


def test_zero_k_returns_no_rows_and_negative_k_raises(spark):
    assert recommender.recommend_top_k(*input_tables(spark), k=0).isEmpty()
    with pytest.raises(ValueError):
        recommender.recommend_top_k(*input_tables(spark), k=-1)


def test_zero_score_candidate_is_retained(spark):
    rows = [
        make_review("u", "A", 0),
        make_review("v", "A", 3),
        make_review("v", "B", 3),
    ]
    top_k_df = recommender.recommend_top_k(
        table(spark, "reviews", rows), input_tables(spark)[1]
    )
    assert collect_sorted_rows(top_k_df) == [("u", "B", 0.0)]


def test_locations_with_same_concatenated_city_and_state_do_not_collide(spark):
    listings = [
        {"business_id": "A", "city": "Ab", "state": "C"},
        {"business_id": "B", "city": "A", "state": "bC"},
    ]
    reviews_df = table(
        spark, "reviews", [make_review("u", "A", 1), make_review("u", "B", 1)]
    )
    counts_df = ratings.location_counts(
        reviews_df, table(spark, "businesses", listings)
    )
    assert collect_sorted_rows(ratings.home_location(counts_df)) == [
        ("u", "A", "bC", 1, 2, 2)
    ]


def test_report_drops_businesses_without_profile_and_assigns_sequential_ids(spark):
    reviews_df, businesses_df = input_tables(spark)
    profile_rows = [("A", 3.75, 1.0, 0.0, 0.5, 0.0), ("B", 3.0, 0.8, 0.5, 0.5, 0.3)]
    profiles_df = spark.createDataFrame(profile_rows, schemas.ASPECT_PROFILE)
    top_k_df = recommender.recommend_top_k(reviews_df, businesses_df, k=2)
    report_df = serving.recommendation_report(top_k_df, businesses_df, profiles_df)
    assert collect_sorted_rows(report_df, "id", "userId", "businessId", "stars") == [
        (1, "u2", "B", 3.0),
        (2, "u3", "A", 3.75),
    ]


def test_approx_top_k_with_zero_tolerance_matches_exact_top_k(any_spark):
    approx_df = approx_recommend_top_k(
        *input_tables(any_spark), k=3, tolerance=0, term_cost=0.1
    )
    exact_df = recommender.Recommender(*input_tables(any_spark)).candidates(3)
    assert_same_rows(approx_df, exact_df.select(approx_df.columns))


def test_scores_only_requested_users_but_uses_all_reviews(spark):
    model = recommender.Recommender(*input_tables(spark))
    requested_users_df = spark.sql("SELECT 'u2' AS user_id")
    assert set(collect_sorted_rows(model.tastes(requested_users_df), "subject")) == {
        ("u2",)
    }
    assert collect_sorted_rows(
        model.candidates(2, requested_users_df), "business_id", "score"
    ) == [("B", 4 / 8)]


def test_tile_receives_one_row_per_feature_even_for_hot_key(spark, monkeypatch):
    original_score_tile = kernels.score_tile

    def checked_score_tile(block, item_features, *args):
        features = item_features["feature"].drop_null()
        if len(features) != len(features.unique()):
            raise ValueError("a feature came in several rows")
        return original_score_tile(block, item_features, *args)

    monkeypatch.setattr(kernels, "score_tile", checked_score_tile)
    rows = [
        make_review(f"u{user}", business, 3)
        for user in range(300)
        for business in ("A", "BCD"[user % 3])
    ]
    top_k_df = recommender.recommend_top_k(
        table(spark, "reviews", rows), input_tables(spark)[1]
    )
    assert top_k_df.count() == 600


def test_city_cooccurrence_counts_are_not_replicated_for_thousands_of_users(
    spark, monkeypatch
):
    original_score_tile = kernels.score_tile
    feature_row_count = spark.sparkContext.accumulator(0)

    def score_tile_spy(block, item_features, *args):
        feature_row_count.add(len(item_features["feature"].drop_null()))
        return original_score_tile(block, item_features, *args)

    monkeypatch.setattr(kernels, "score_tile", score_tile_spy)
    business_id_expr = (
        "if(id % 2 = 0, 'A', substr('BCD', int(id % 3) + 1, 1)) AS business_id"
    )
    reviews_df = spark.range(60_000).selectExpr(
        "string(id div 2) AS user_id", business_id_expr, "3 AS stars"
    )
    assert (
        recommender.recommend_top_k(reviews_df, input_tables(spark)[1]).count()
        == 60_000
    )
    assert feature_row_count.value == 4


def test_tile_with_many_features_reduces_panel_width_without_changing_results(
    spark, monkeypatch
):
    expected = collect_sorted_rows(recommender.recommend_top_k(*input_tables(spark), 2))
    original_trait_panels = kernels._trait_panels

    def checked_trait_panels(item_features, features, slots, panel_width):
        if len(features.dictionary) * panel_width > 12:
            raise ValueError("a panel has too many cells")
        return original_trait_panels(item_features, features, slots, panel_width)

    monkeypatch.setattr(kernels, "PANEL_CELLS", 12)
    monkeypatch.setattr(kernels, "_trait_panels", checked_trait_panels)
    assert (
        collect_sorted_rows(recommender.recommend_top_k(*input_tables(spark), 2))
        == expected
    )
