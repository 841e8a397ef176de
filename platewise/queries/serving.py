"""Serving queries for the web page."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.fields import is_restaurant
from platewise.jobs import publish
from platewise.operators import catalog, serving, words
from platewise.plans.concurrency import run_concurrently
from platewise.plans.scratch import scratch_path
from platewise.queries.inputs import (
    load_lexicon,
    load_profiles,
    load_recommendations,
    load_requests_and_report,
)
from platewise.sources.tables import read_table, read_tables


def user_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommended businesses, with name and address, for each user with a page view."""
    return serving.user_top_n(*load_requests_and_report(spark, data_dir))


def filter_by_cuisine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each page view's recommendations to the selected cuisines."""
    return serving.filter_by_cuisine(*load_requests_and_report(spark, data_dir))


def recommend_by_aspect_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank recommendations by the aspects that each user mentions in reviews."""
    recommendations, lexicon = run_concurrently(
        spark,
        lambda: load_recommendations(spark, data_dir),
        lambda: load_lexicon(spark, data_dir),
    )
    reviews = read_table(spark, data_dir, "reviews")
    return serving.rank_by_aspect_interest(recommendations, reviews, lexicon)


def aspect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four aspect scores for each restaurant's bar chart."""
    businesses = read_table(spark, data_dir, "businesses")
    return serving.aspect_histogram(
        businesses, load_profiles(spark, data_dir, is_restaurant())
    )


def restaurant_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one record per restaurant: details, aspect scores and word cloud."""
    tables = read_tables(spark, data_dir, "reviews", "businesses", "stop_words")
    reviews, businesses, _ = tables
    profiles = load_profiles(spark, data_dir, is_restaurant())
    cards = serving.restaurant_cards(
        businesses, reviews, profiles, words.top_words(*tables)
    )
    return publish.write_restaurant_cards(cards, scratch_path(spark, "cards"))


def cuisine_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restaurant count and mean stars for each cuisine facet."""
    return catalog.cuisine_facets(read_table(spark, data_dir, "businesses"))
