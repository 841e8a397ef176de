"""Tests that evaluate trained models on held-out data."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from platewise.operators.learning import (
    factors,
    segments,
    star_models,
    text_classes,
    topics,
)
from platewise.queries import learning, sql
from platewise.sources import schemas
from platewise.sources.tables import read_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    make_review,
    collect_sorted_rows,
    table,
)

ASPECTS = list(schemas.ASPECTS)


def train_holdout_split(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    reviews = (
        run_reference_sql(data_dir, "dated_reviews").to_pandas().dropna(subset="day")
    )
    return reviews[reviews.date < "2023"], reviews[reviews.date >= "2023"]


@pytest.mark.parametrize(
    "query, needed",
    [
        (learning.learned_star_prediction, ["user_id", "business_id"]),
        (learning.stars_from_text, ["text"]),
    ],
)
def test_star_predictions_cover_holdout_and_beat_mean_baseline(setup, query, needed):
    train, holdout = (
        split[split.stars.between(1, 5)]
        .dropna(subset=needed)
        .drop_duplicates("review_id")
        for split in train_holdout_split(setup[1])
    )
    actual = query(*setup).toPandas()
    assert sorted(actual.review_id) == sorted(holdout.review_id)
    assert actual.predicted_stars.between(1, 5).all()

    # The small synthetic tables have random star ratings, so there is no signal to learn.
    if min(len(train), len(holdout)) >= 1_000:
        error = np.linalg.norm(actual.stars - actual.predicted_stars)
        assert error <= 0.92 * np.linalg.norm(actual.stars - train.stars.mean())


def test_learned_recommendations_are_personalised_and_beat_random_baseline(setup):
    train, holdout = (
        split.dropna(subset=["user_id", "business_id", "stars"])
        for split in train_holdout_split(setup[1])
    )
    connection = connect_duckdb(setup[1])
    home_locations = connection.sql(
        f"""
        WITH early AS (FROM ({sql.get_statement("dated_reviews")}) WHERE day < DATE '2023-01-01')
        FROM (WITH reviews AS (FROM early) {sql.get_statement("home_location")})"""
    ).df()
    businesses = connection.sql("SELECT business_id, city, state FROM businesses").df()
    businesses = businesses[businesses.business_id.isin(train.business_id)]
    ids_by_location = businesses.groupby(["city", "state"]).business_id
    train_visits = train.groupby("user_id").business_id.agg(set)
    holdout_visits = holdout.groupby("user_id").business_id.agg(set)
    actual = learning.learned_recommend_top_k(*setup).toPandas().sort_values("rank")
    recs_by_user = dict(list(actual.groupby("user_id")))

    hits = baseline_hits = target_count = 0
    for home in home_locations.itertuples():
        candidates = (
            set(ids_by_location.get_group((home.city, home.state)))
            - train_visits[home.user_id]
        )
        user_recs = recs_by_user.pop(home.user_id, actual[:0])
        assert (
            len(user_recs)
            == len(candidates & set(user_recs.business_id))
            == min(8, len(candidates))
        )
        assert user_recs.score.is_monotonic_decreasing
        targets = candidates & holdout_visits.get(home.user_id, set())
        target_count += len(targets)
        hits += user_recs.business_id.isin(targets).sum()
        baseline_hits += len(targets) * len(user_recs) / max(len(candidates), 1)
    assert not recs_by_user
    assert actual.groupby("business_id").score.nunique().max() > 1
    assert target_count < 500 or hits >= 1.5 * baseline_hits


def test_aspect_weights_match_least_squares_fit(setup):
    scores = run_reference_sql(setup[1], "review_aspect_scores").to_pandas()
    scores = scores[scores.stars.between(1, 5)]
    features = np.column_stack(
        [np.ones(len(scores)), scores[ASPECTS].div(scores.stars, axis=0)]
    )
    expected = np.linalg.lstsq(features, scores.stars)[0]

    actual = learning.aspect_star_regression(*setup).toPandas().set_index("term")
    np.testing.assert_allclose(
        actual.coefficient[["intercept", *ASPECTS]], expected, rtol=1e-8
    )
    assert set(actual.review_count) == {len(scores)}


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [
            "good pizza",
            "great patio",
            "good waiter",
            "table",
            "bad pizza",
            "cheap pizza",
        ],
        [
            "good pizza",
            "great patio",
            "waiter good price good",
            "waiter great price great",
            "ate",
        ],
    ],
    ids=["no reviews", "constant input", "equal inputs"],
)
def test_aspect_weights_are_null_when_design_matrix_is_rank_deficient(
    spark, lexicon, texts
):
    reviews = [make_review("u", "b", 1 + i % 5, text) for i, text in enumerate(texts)]
    fit = star_models.aspect_star_regression(table(spark, "reviews", reviews), lexicon)
    assert (
        collect_sorted_rows(fit, "coefficient", "review_count")
        == [(None, len(texts))] * 5
    )


def test_segments_converge_to_compact_clusters(setup):
    actual = learning.restaurant_segments(*setup).toPandas()
    points = actual[ASPECTS].to_numpy()
    centroids = actual.groupby("segment")[ASPECTS].mean()
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assigned_distances = distances[actual.index, actual.segment - 1]
    np.testing.assert_allclose(actual.distance, assigned_distances, atol=1e-12)
    assert (actual.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.97
    assert (actual.distance**2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


def test_one_segment_per_distinct_point_when_fewer_than_k(spark):
    rows = [(f"b{i}", 3.0, float(i % 2), 0.0, 0.0, 0.0) for i in range(4)]
    listings = [{"business_id": row[0], "categories": "Restaurants"} for row in rows]
    profiles = spark.createDataFrame(rows, schemas.ASPECT_PROFILE)
    actual = segments.restaurant_segments(
        profiles, table(spark, "businesses", listings)
    )
    assert collect_sorted_rows(actual, "segment", "distance") == [
        (1, 0.0),
        (1, 0.0),
        (2, 0.0),
        (2, 0.0),
    ]


def test_restaurant_text_classifier_has_high_auc(spark, sample_dir):
    actual = learning.restaurant_from_text(spark, sample_dir).toPandas()
    probabilities = actual.groupby("label").probability.agg(list)
    pairwise_diffs = np.subtract.outer(probabilities[True], probabilities[False])
    assert actual.probability.between(0, 1).all()
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.9


def test_business_label_does_not_leak_into_its_prediction(tight_spark, awkward_dir):
    reviews, businesses = read_tables(tight_spark, awkward_dir, "reviews", "businesses")

    def predict_with_categories(categories: str):
        categories_col = when(col("business_id") == "b0", categories).otherwise(
            col("categories")
        )
        relabelled = businesses.withColumn("categories", categories_col)
        predictions = text_classes.restaurant_from_text(reviews, relabelled)
        return predictions.where("business_id = 'b0'").first()

    as_restaurant = predict_with_categories("RESTAURANTS")
    as_shop = predict_with_categories("Shopping")
    assert (as_restaurant.label, as_shop.label) == (True, False)
    assert as_restaurant.probability == pytest.approx(as_shop.probability, rel=1e-12)


def test_predicts_word_aspect_from_context(spark, sample_dir):
    tokens = (
        run_reference_sql(sample_dir, "token_lemmas")
        .to_pandas()
        .query("occurrences >= 20")
    )
    tokens = tokens.merge(
        run_reference_sql(sample_dir, "lemma_roles").to_pandas(), how="left"
    )
    expected = tokens[tokens.lemma.isna() | (tokens.role == "mention")]
    actual = learning.unknown_word_aspects(spark, sample_dir).toPandas()

    assert (
        len(actual)
        == len(expected)
        == len(actual.merge(expected, on=["token", "occurrences"]))
    )
    assert (
        actual.predicted_aspect.isin(ASPECTS).all()
        and actual.confidence.between(0, 1).all()
    )
    recall = (
        (actual.predicted_aspect == actual.known_aspect)
        .groupby(actual.known_aspect)
        .mean()
    )
    assert recall.mean() >= 0.7


def test_topics_are_distinct_and_correlate_with_cuisine(spark, sample_dir):
    actual = learning.review_topics(spark, sample_dir).toPandas()
    topic_shares = actual.pivot(index="business_id", columns="topic", values="share")
    np.testing.assert_allclose(topic_shares.sum(axis=1), 1)
    assert actual.topic_words.nunique() == topic_shares.shape[1]

    # Categories are not model features, but topic shares should be more similar within a cuisine.
    labels = run_reference_sql(sample_dir, "category_labels").to_pandas()
    labels = labels[~labels.label.str.contains("Restaurant")]
    label_matrix = pd.crosstab(labels.business_id, labels.label).reindex(
        topic_shares.index, fill_value=0
    )
    pairs = np.triu_indices(len(topic_shares), 1)
    same_cuisine = (label_matrix @ label_matrix.T).to_numpy()[pairs] > 0
    similarity = (topic_shares.to_numpy() @ topic_shares.to_numpy().T)[pairs]
    assert similarity[same_cuisine].mean() > 1.2 * similarity[~same_cuisine].mean()


def compute_topic_shares(spark, texts: list[str]) -> pd.DataFrame:
    listings = [
        {"business_id": f"{n:03d}", "categories": "Restaurant"}
        for n in range(len(texts))
    ]
    reviews = [
        make_review("u", row["business_id"], 3, text)
        for row, text in zip(listings, texts)
    ]
    tables = {"reviews": reviews, "businesses": listings, "stop_words": []}
    topics_df = topics.review_topics(
        *(table(spark, *entry) for entry in tables.items())
    )
    return topics_df.toPandas().pivot(
        index="business_id", columns="topic", values="share"
    )


def test_topic_model_uses_full_vocabulary(spark):
    # The second topic contains only the 300 rarest of the 6,300 words.
    words = ["".join(letters) for letters in product("abcdefghi", repeat=4)]
    topic_shares = compute_topic_shares(
        spark, [" ".join(words[:6_000] * 2)] * 4 + [" ".join(words[-300:] * 2)] * 2
    )
    overlap = np.minimum(topic_shares[:4].max(), topic_shares[4:].max()).sum()
    assert overlap < 0.05 and (topic_shares.max(axis=1) > 0.5).all()


def test_topic_shares_are_computed_for_reviews_without_repeated_words(spark):
    topic_shares = compute_topic_shares(
        spark, ["pizza pasta olive basil", "sushi ramen miso"] * 5
    )
    assert topic_shares.shape == (10, 10) and not np.allclose(topic_shares, 0.1)
    np.testing.assert_allclose(topic_shares.sum(axis=1), 1)


def test_factors_are_independent_of_partitioning(spark, tight_spark):
    rng = np.random.default_rng(0)
    rows = [
        make_review(f"u{user}", f"b{business}", int(rng.integers(1, 6)))
        for user in range(40)
        for business in (0, *rng.integers(1, 12, 2))
    ]
    predictions = []
    for session, num_partitions in ((spark, 1), (tight_spark, 5)):
        ratings = table(session, "reviews", rows).repartition(num_partitions)
        predictions.append(factors.predict_stars(factors.fit_stars(ratings), ratings))
    assert_same_rows(*predictions)
