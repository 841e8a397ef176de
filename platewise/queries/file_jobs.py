"""Queries that run the file-based batch jobs on exported tables and read back their output."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.fields import is_in_city
from platewise.jobs import batch
from platewise.jobs.chain import run_chain
from platewise.operators.recommender import LIST_LENGTH
from platewise.plans.concurrency import run_concurrently
from platewise.plans.scratch import scratch_path
from platewise.queries.inputs import (
    export_csv,
    export_json_lines,
    load_profiles,
    load_recommendations,
)
from platewise.sources import files, schemas


def _export_json_dumps(spark: SparkSession, data_dir: str) -> list[str]:
    """Export businesses and reviews as JSON Lines and return their paths in that order."""
    return run_concurrently(
        spark,
        lambda: export_json_lines(spark, data_dir, "businesses"),
        lambda: export_json_lines(spark, data_dir, "reviews"),
    )


def restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the businesses that are restaurants."""
    output_dir = scratch_path(spark, "restaurants")
    batch.clean_businesses(
        spark, export_json_lines(spark, data_dir, "businesses"), output_dir
    )
    return files.read_json(spark, output_dir, schemas.FLAT_BUSINESS)


def restaurant_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return restaurant reviews enriched with the restaurant's city."""
    output_dir = scratch_path(spark, "restaurant-reviews")
    batch.clean_reviews(spark, *_export_json_dumps(spark, data_dir), output_dir)
    return files.read_json(spark, output_dir, schemas.RESTAURANT_REVIEW)


def recommend_top_k(
    spark: SparkSession, data_dir: str, k: int = LIST_LENGTH
) -> DataFrame:
    """Recommend the top `k` unvisited businesses in each user's home city."""
    businesses_dir, reviews_dir = _export_json_dumps(spark, data_dir)
    output_dir = scratch_path(spark, "recommendations")
    batch.recommend(spark, reviews_dir, businesses_dir, k, output_dir)
    return files.read_csv(spark, output_dir, schemas.RECOMMENDATION)


def aspect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each business on food, environment, service and price."""
    output_dir = scratch_path(spark, "profiles")
    reviews_dir = export_json_lines(spark, data_dir, "reviews")
    batch.score_aspects(spark, reviews_dir, output_dir, word_folder=data_dir)
    return files.read_csv(spark, output_dir, schemas.ASPECT_PROFILE)


def visitor_top_k(
    spark: SparkSession,
    data_dir: str,
    city: str = "Marrowgate",
    state: str = "QA",
    keywords: str = "sushi-ramen-udon",
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return the `k` top-rated businesses in a city whose reviews contain a keyword."""
    city_filter = is_in_city(city, state)
    dump_dirs, profiles_dir = run_concurrently(
        spark,
        lambda: _export_json_dumps(spark, data_dir),
        lambda: export_csv(load_profiles(spark, data_dir, city_filter)),
    )
    output_dir = scratch_path(spark, "visitor")
    batch.search_for_visitor(
        spark, *dump_dirs, profiles_dir, city, state, keywords, k, output_dir
    )
    return files.read_csv(spark, output_dir, schemas.VISITOR_PAGE, header=True)


def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the row-numbered serving table of recommendations, details and aspect scores."""
    input_dirs = run_concurrently(
        spark,
        lambda: export_json_lines(spark, data_dir, "businesses"),
        lambda: export_csv(load_recommendations(spark, data_dir)),
        lambda: export_csv(load_profiles(spark, data_dir)),
    )
    output_dir = scratch_path(spark, "report")
    batch.build_report(spark, *input_dirs, output_dir)
    return files.read_csv(spark, output_dir, schemas.REPORT, header=True)


def restaurant_report_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the restaurant-only report by running the full resumable pipeline."""
    root = scratch_path(spark, "chain")
    report_dir = run_chain(
        spark,
        *_export_json_dumps(spark, data_dir),
        LIST_LENGTH,
        root,
        word_folder=data_dir
    )
    return files.read_csv(spark, report_dir, schemas.REPORT, header=True)
