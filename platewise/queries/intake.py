"""Ingestion queries: validation, feed parsing, upserts and incremental refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from platewise.jobs import intake, publish
from platewise.jobs.refresh import PairCountStore, ProfileStore, ServedRecommendations
from platewise.jobs.upsert import DUMP_VERSION, RestaurantStore, ReviewStore
from platewise.operators import catalog, feeds
from platewise.operators.ratings import VISIT_KEY
from platewise.operators.recommender import (
    LIST_LENGTH,
    Recommender,
    run_on_ratings_and_locations,
)
from platewise.plans.concurrency import run_concurrently
from platewise.plans.scratch import materialize, scratch_path
from platewise.queries.inputs import load_lexicon, read_reviews_and_businesses
from platewise.sources.tables import read_table, table_path


def review_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw review line into a typed record or a quarantine reason."""
    parsed = feeds.parse_reviews(read_table(spark, data_dir, "review_feed"))
    output_dir = scratch_path(spark, "review-feed")
    return intake.split_feed(
        parsed, f"{output_dir}/reviews", f"{output_dir}/quarantine"
    )


def business_feed_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw business line into a typed record or a quarantine reason."""
    parsed = feeds.parse_businesses(read_table(spark, data_dir, "business_feed"))
    output_dir = scratch_path(spark, "business-feed")
    return intake.split_feed(
        parsed, f"{output_dir}/businesses", f"{output_dir}/quarantine"
    )


def review_feed_strict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each incoming review file for the recommender and report its first invalid line."""
    feed = read_table(spark, data_dir, "review_feed")
    output_dir = scratch_path(spark, "review-files")
    return intake.ingest_review_files(
        feed, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )


def business_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields of the raw business feed and detect type drift."""
    return feeds.profile_field_types(read_table(spark, data_dir, "business_feed"))


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the review and business dumps that violate each data quality rule."""
    # Infer the schemas from the files, since the schemas are validated too.
    dumps = (
        spark.read.parquet(table_path(data_dir, name))
        for name in ("reviews", "businesses")
    )
    return intake.validate_dumps(*dumps, scratch_path(spark, "failing-rows"))


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent city and state spellings of the same location."""
    return catalog.location_spellings(read_table(spark, data_dir, "businesses"))


def restaurant_reviews_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write restaurant reviews partitioned by state and year, and return counts per partition."""
    output_dir = scratch_path(spark, "reviews-by-state")
    publish.write_reviews_by_state(
        *read_reviews_and_businesses(spark, data_dir), output_dir
    )
    return (
        publish.read_reviews_by_state(spark, output_dir)
        .groupBy("state", "year", "business_id")
        .agg(count("*").alias("rows"), count_distinct("review_id").alias("reviews"))
        .groupBy("state", "year")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("reviews").alias("review_count"),
            count("*").alias("restaurant_count"),
        )
    )


def _build_merged_review_store(spark: SparkSession, data_dir: str) -> ReviewStore:
    review_store = ReviewStore(spark, scratch_path(spark, "review-store"))
    review_store.load(read_table(spark, data_dir, "reviews"))
    review_store.merge(read_table(spark, data_dir, "review_feed"))
    return review_store


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the review feed and return each stored review with its merge action."""
    return _build_merged_review_store(spark, data_dir).actions()


def restaurant_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the business feed and return each stored restaurant with its merge action."""
    restaurant_store = RestaurantStore(spark, scratch_path(spark, "restaurant-store"))
    restaurant_store.load(read_table(spark, data_dir, "businesses"))
    restaurant_store.merge(read_table(spark, data_dir, "business_feed"))
    return restaurant_store.actions()


def aspect_profile_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the stored profiles, scoring only the reviews changed by the feed."""
    review_store, lexicon = run_concurrently(
        spark,
        lambda: _build_merged_review_store(spark, data_dir),
        lambda: load_lexicon(spark, data_dir),
    )
    profile_store = ProfileStore(spark, scratch_path(spark, "profile-store"))
    profile_store.refresh(review_store, lexicon)
    return profile_store.read()


def cooccurrence_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored co-occurrence counts and return those changed by the review feed."""
    pair_store = PairCountStore(spark, scratch_path(spark, "pair-store"))
    pair_store.refresh(_build_merged_review_store(spark, data_dir))
    return pair_store.changed_since(DUMP_VERSION)


def recommendation_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the served recommendations after merging the feed and return each user's diff."""
    base_reviews, businesses = read_reviews_and_businesses(spark, data_dir)
    serving_store = ServedRecommendations(spark, scratch_path(spark, "served"))

    def get_top_candidates(*tables: DataFrame) -> DataFrame:
        return Recommender(*tables).candidates(LIST_LENGTH).select(*VISIT_KEY, "score")

    def build_recommendations(reviews: DataFrame) -> DataFrame:
        return run_on_ratings_and_locations(get_top_candidates, reviews, businesses)

    _, new_recommendations = run_concurrently(
        spark,
        lambda: serving_store.publish(build_recommendations(base_reviews)),
        lambda: materialize(
            build_recommendations(_build_merged_review_store(spark, data_dir).read())
        ),
    )
    previous_version = serving_store.table.version
    serving_store.publish(new_recommendations)
    return serving_store.compared_with(previous_version)
