"""Queries for the recommender's inputs, model, variants and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import publish
from platewise.operators import (
    biases,
    cooccurrence,
    evaluation,
    feeds,
    pruned_recommender,
    random_walk,
    ratings,
    recommender,
)
from platewise.plans.scratch import scratch_path
from platewise.queries.inputs import HOLDOUT_START_DATE, read_reviews_and_businesses
from platewise.sources.tables import read_table


def _read_feed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return feeds.accepted_records(
        feeds.parse_reviews(read_table(spark, data_dir, "review_feed"))
    )


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and sum of stars per user and business."""
    return ratings.rating_matrix(read_table(spark, data_dir, "reviews"))


def item_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each business's aggregated ratings with the values in its listing."""
    return ratings.item_rating_summary(*read_reviews_and_businesses(spark, data_dir))


def home_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city in which each user has the most ratings."""
    return ratings.home_location(
        ratings.location_counts(*read_reviews_and_businesses(spark, data_dir))
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per user with their home location and visited businesses."""
    return ratings.user_history(*read_reviews_and_businesses(spark, data_dir))


def item_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paginated list of each business's reviewers and their ratings."""
    return ratings.item_reviewers(read_table(spark, data_dir, "reviews"))


def approx_reviewer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per city, per state and overall."""
    return ratings.approx_reviewer_counts(*read_reviews_and_businesses(spark, data_dir))


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user and business rating biases, each adjusted for the other."""
    return biases.rating_biases(read_table(spark, data_dir, "reviews"))


def item_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the item-to-item model: co-occurrence counts and their weights."""
    reviews = read_table(spark, data_dir, "reviews")
    return publish.write_item_weights(reviews, scratch_path(spark, "item-weights"))


def eligible_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every candidate in each user's home city."""
    return recommender.Recommender(
        *read_reviews_and_businesses(spark, data_dir)
    ).candidates()


def predicted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the user-business pairs in the review feed using the model built from the dump."""
    reviews = read_table(spark, data_dir, "reviews")
    return cooccurrence.predicted_scores(reviews, _read_feed_reviews(spark, data_dir))


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses in a user's history that contribute most to each recommendation."""
    return recommender.recommendation_reasons(
        *read_reviews_and_businesses(spark, data_dir)
    )


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend for existing and new users, padding lists with top-rated home-city businesses."""
    reviews, businesses = read_reviews_and_businesses(spark, data_dir)
    return recommender.recommend_with_fallback(
        reviews, _read_feed_reviews(spark, data_dir), businesses
    )


def recommend_away_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend businesses in each user's second most reviewed city."""
    return recommender.recommend_away_from_home(
        *read_reviews_and_businesses(spark, data_dir)
    )


def recommend_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend businesses using a random walk on the co-occurrence graph."""
    return random_walk.recommend_random_walk(
        *read_reviews_and_businesses(spark, data_dir)
    )


def approx_recommend_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate top-k recommendations at a cost independent of city size."""
    return pruned_recommender.approx_recommend_top_k(
        *read_reviews_and_businesses(spark, data_dir)
    )


def recommend_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate, precision, recall and NDCG on a time-based holdout set."""
    return evaluation.holdout_metrics(
        *read_reviews_and_businesses(spark, data_dir), HOLDOUT_START_DATE
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the user and business coverage of the recommendations per city."""
    return evaluation.coverage(*read_reviews_and_businesses(spark, data_dir))
