"""Queries that replay tables through a streaming job in micro-batches and return its result."""

from pyspark.sql import DataFrame, SparkSession

from platewise.operators.recommender import LIST_LENGTH, Recommender
from platewise.plans.scratch import scratch_path
from platewise.queries.inputs import (
    load_lexicon,
    load_profiled_businesses,
    read_reviews_and_businesses,
)
from platewise.sources.tables import read_table, read_tables
from platewise.streaming import feed, reviews, traffic
from platewise.streaming.running import StreamJob, replay


def _run(
    job_cls: type[StreamJob], stream: DataFrame, *extra_inputs: DataFrame
) -> DataFrame:
    spark = stream.sparkSession
    job = job_cls(spark, scratch_path(spark, "stream"))
    job.start(stream, *extra_inputs)
    job.wait()
    return job.result()


def stream_restaurant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and deduplicate restaurant reviews from the feed."""
    feed_stream = replay(spark, data_dir, "review_feed")
    return _run(
        feed.RestaurantReviewStream,
        feed_stream,
        read_table(spark, data_dir, "businesses"),
    )


def stream_live_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each business's rating from the latest version of each review in the feed."""
    return _run(feed.LiveRatingStream, replay(spark, data_dir, "review_feed"))


def stream_aspect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update aspect profiles from the review stream."""
    review_stream = replay(spark, data_dir, "reviews")
    return _run(
        reviews.AspectProfileStream, review_stream, load_lexicon(spark, data_dir)
    )


def stream_home_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update users' home cities from the review stream."""
    review_stream = replay(spark, data_dir, "reviews")
    return _run(
        reviews.HomeLocationStream,
        review_stream,
        read_table(spark, data_dir, "businesses"),
    )


def stream_item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update co-occurrence counts from the review stream."""
    return _run(reviews.CooccurrenceStream, replay(spark, data_dir, "reviews"))


def stream_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect weeks in which a business receives a burst of very low or very high ratings."""
    return _run(reviews.RatingBurstStream, replay(spark, data_dir, "reviews"))


def stream_visitor_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response for each search in the stream."""
    return _run(
        traffic.VisitorSearchStream,
        replay(spark, data_dir, "visitor_searches"),
        *read_tables(spark, data_dir, "businesses", "reviews"),
        load_profiled_businesses(spark, data_dir),
    )


def stream_keyword_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per state and keyword over sliding day windows."""
    return _run(
        traffic.KeywordDemandStream, replay(spark, data_dir, "visitor_searches")
    )


def stream_page_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize page views and report cuisine filter usage per session."""
    return _run(traffic.PageSessionStream, replay(spark, data_dir, "page_requests"))


def stream_recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews written within a week of a page view, flagging recommended businesses."""
    return _run(
        traffic.RecommendationUptakeStream,
        replay(spark, data_dir, "page_requests"),
        replay(spark, data_dir, "review_feed"),
        Recommender(*read_reviews_and_businesses(spark, data_dir)).candidates(
            LIST_LENGTH
        ),
    )
