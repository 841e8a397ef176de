"""Tests for shuffle behavior and per-task data volume, which determine how the jobs scale."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from platewise import settings
from platewise.jobs.refresh import PairCountStore
from platewise.operators import (
    aspects,
    cooccurrence,
    random_walk,
    ratings,
    recommender,
    search,
)
from platewise.operators.learning import least_squares, text_classes
from platewise.plans import clustering, joins, kernels, matching
from platewise.plans.scratch import materialize
from platewise.plans.sizing import stored_bytes
from tests.support import assert_same_rows, make_review, collect_sorted_rows, table

LISTINGS = [
    {
        "business_id": name,
        "city": "Alton",
        "state": "AA",
        "stars": 4.0,
        "categories": label,
    }
    for name, label in zip("ABCD", ["Restaurants", "Shopping"] * 2)
]
# The review texts are synthetic test data.
REVIEWS = [
    make_review(f"u{i % 7}", "AAABCD"[i % 6], 4, f"Good good soup {'xyz'[i % 3]}")
    for i in range(60)
]


def inputs(spark):
    return table(spark, "reviews", REVIEWS + REVIEWS[:9]), table(
        spark, "businesses", LISTINGS
    )


def shuffled_columns(df: DataFrame) -> set[str]:
    """Return the names of all columns shuffled in the DataFrame's physical plan."""
    names = set()
    plans = [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "AdaptiveSparkPlan":
            plans.append(plan.executedPlan())
        if plan.nodeName() == "Exchange":
            names.update(plan.schema().fieldNames())
        plans.extend(plan.children().apply(i) for i in range(plan.children().size()))
    return names


def test_building_postings_does_not_shuffle_words(spark):
    reviews, businesses = inputs(spark)
    assert "word" not in shuffled_columns(
        search.build_all_postings(reviews, businesses, reviews)
    )


def test_postings_are_complete_when_business_exceeds_row_limit(spark):
    session = spark.newSession()
    session.conf.set(settings.GATHERED_ROWS.key, 20)
    reviews, businesses = inputs(session)
    expected = search.build_postings(
        search.business_words(reviews), businesses, reviews
    )
    actual = search.build_all_postings(reviews, businesses, reviews)
    assert_same_rows(actual.select(expected.columns), expected)


def test_range_filter_is_skipped_when_batch_covers_most_slots(spark):
    assert str(clustering.build_slot_filter(spark.range(20_000), ["id"])) == str(
        lit(True)
    )


def test_table_clustered_in_place_returns_only_requested_keys(tight_spark):
    clustered = clustering.ClusteredTable(
        tight_spark.range(5_000), ["id"], in_place=True
    )
    lookup_keys = tight_spark.range(0, 6_000, 15)
    assert collect_sorted_rows(clustered.rows_for(lookup_keys)) == [
        (key,) for key in range(0, 5_000, 15)
    ]


def test_keyword_index_deduplicates_reviews_without_shuffling_words(spark):
    index = search.keyword_index(inputs(spark)[0])
    assert "word" not in shuffled_columns(index)
    assert collect_sorted_rows(index.filter("word = 'good' AND business_id < 'C'")) == [
        ("good", "A", 60, 30),
        ("good", "B", 20, 10),
    ]


def test_normal_equations_are_solved_without_shuffling_partial_sums(spark, monkeypatch):
    shuffled = set()

    def materialize_spy(df):
        shuffled.update(shuffled_columns(df))
        return materialize(df)

    monkeypatch.setattr(least_squares, "materialize", materialize_spy)
    observed = inputs(spark)[0].selectExpr(
        "user_id", "business_id", "1D weight", "1D target"
    )
    user_factors, _ = least_squares.factorise(observed, rank=3, penalty=0.1, sweeps=1)
    assert user_factors.count() == 7 and "sum" not in shuffled


def test_tile_selects_top_k_across_all_panels(spark):
    ids = [f"b{i:03d}" for i in range(700)]
    listings = [LISTINGS[0] | {"business_id": business_id} for business_id in ids]
    rows = [
        make_review(f"u{other_id}", business_id, 3)
        for other_id in ids[1:]
        for business_id in (ids[0], other_id)
    ]
    reviews = table(spark, "reviews", rows)
    businesses = table(spark, "businesses", listings)
    model = recommender.Recommender(reviews, businesses)
    match_inputs = model.tastes(), model.traits(), model.targets()
    matches = matching._match_in_tiles(*match_inputs, 2, kernels.normalised).filter(
        "subject = 'ub699'"
    )
    assert collect_sorted_rows(matches, "business_id") == [("b697",), ("b698",)]


def test_item_features_are_pruned_to_user_features_per_city(spark):
    rows = [
        make_review("local", "A", 3),
        *(make_review("guest", business_id, 3) for business_id in "ABEEE"),
    ]
    listings = [*LISTINGS, {"business_id": "E", "city": "Brook", "state": "BB"}]
    reviews = table(spark, "reviews", rows)
    businesses = table(spark, "businesses", listings)
    model = recommender.Recommender(reviews, businesses)
    assert collect_sorted_rows(
        model.traits(model.tastes()).filter("city = 'Alton'"), "feature"
    ) == [("bA",)]


def test_word_weights_are_labelled_without_shuffling_words(spark, monkeypatch):
    shuffled = set()
    original_bayes = text_classes.leave_one_out_bayes

    def bayes_spy(features, *args, **kwargs):
        shuffled.update(shuffled_columns(features))
        return original_bayes(features, *args, **kwargs)

    monkeypatch.setattr(text_classes, "leave_one_out_bayes", bayes_spy)
    assert text_classes.restaurant_from_text(*inputs(spark)).count() == 4
    assert "feature" not in shuffled


def test_word_lookup_with_partial_broadcast_matches_left_join(spark):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES.key, 3 * joins.WORD_ROW_BYTES)
    facts = materialize(
        session.range(100).selectExpr("id", "string(nullif(id % 12, 0)) AS word")
    )
    words = materialize(
        session.range(10).selectExpr("string(id) AS word", "id AS uses")
    )
    actual = joins.lookup_words(facts, words, "word", col("uses"))
    assert_same_rows(actual, facts.join(words, "word", "left"))


def test_aspect_pair_partition_count_scales_with_input_size(spark, lexicon):
    session = spark.newSession()
    reviews = materialize(inputs(session)[0])
    expected = aspects.aspect_pairs(reviews, lexicon).toArrow()
    session.conf.set(settings.EXPANDING_BYTES.key, stored_bytes(reviews) // 10)
    pairs = aspects.aspect_pairs(reviews, lexicon)
    assert pairs.rdd.getNumPartitions() == 10
    assert_same_rows(pairs, expected)


def test_row_totals_do_not_reshuffle_pair_counts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    weights = cooccurrence.item_weights(inputs(session)[0])
    assert "cooccurrence" not in shuffled_columns(weights)
    sums = weights.groupBy("item", "row_total").agg(
        F.sum("cooccurrence").alias("found")
    )
    assert collect_sorted_rows(sums.selectExpr("found = row_total")) == [(True,)] * 4


def test_non_local_users_affect_random_walk_scores_without_growing_graph(spark):
    rows = [
        make_review("one", "A", 3),
        make_review("both", "A", 3),
        make_review("both", "B", 3),
    ]
    rows += [
        make_review(f"guest{i}", business_id, 3)
        for i in range(50)
        for business_id in "AAEEE"
    ]
    listings = [*LISTINGS, {"business_id": "E", "city": "Brook", "state": "BB"}]
    tables = table(spark, "reviews", rows), table(spark, "businesses", listings)
    assert random_walk._with_components(*tables).filter("graph = 'A'").count() == 4
    # A co-occurs 202 times with itself and once with B; B co-occurs once with each.
    expected_score = (0.5 / 203) / (0.75 + 0.5 / 203)
    actual = collect_sorted_rows(random_walk.recommend_random_walk(*tables))
    assert actual == [("one", 1, "B", pytest.approx(expected_score, abs=1e-13))]


def test_pair_counts_are_partitioned_by_business(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    matrix = materialize(ratings.rating_matrix(inputs(session)[0]))
    for pairs in cooccurrence.pair_counts(matrix), cooccurrence.pair_count_changes(
        matrix, matrix
    ):
        assert pairs.select("item_a", spark_partition_id()).distinct().count() == 4


def test_stored_pair_counts_are_merged_and_partitioned_by_business(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    pair_table = PairCountStore(session, str(tmp_path / "pairs")).table
    pairs = session.range(40).selectExpr("string(id % 2) item_a", "string(id) item_b")
    for count in (1, 2):
        pair_table.add(pairs.withColumn("cooccurrence", lit(count)))
    assert collect_sorted_rows(pair_table.read(), "cooccurrence") == [(3,)] * 40
    assert (
        pair_table.read().select("item_a", spark_partition_id()).distinct().count() == 2
    )


def test_text_partitions_are_not_coalesced_when_count_equals_shuffle_partitions(
    spark, lexicon
):
    session = spark.newSession()
    reviews = materialize(inputs(session)[0])
    expected = aspects.review_aspect_scores(reviews, lexicon).toArrow()
    session.conf.set(settings.EXPANDING_BYTES.key, stored_bytes(reviews) // 10)
    session.conf.set("spark.sql.shuffle.partitions", 10)
    scores = aspects.review_aspect_scores(reviews, lexicon)
    assert scores.rdd.getNumPartitions() >= 10
    assert_same_rows(scores, expected)
